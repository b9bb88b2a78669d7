"""A hidden Markov language model, trained over the whole corpus, that gives every text its exact likelihood."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import words
from paddock.session import discard, written

END = b""
COMMON = 100_000
SEGMENT = 256
SIDE_BY_SIDE = 2_000
TOKENS = 500_000
COUNTS_KEPT = 300_000
SMOOTHING = 0.1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts.keys()), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("body"):
            counts.update(words(text.as_py()))
            counts[END] += 1
            if len(counts) > COUNTS_KEPT:
                yield rows()
                counts.clear()
    yield rows()


@dataclass(frozen=True)
class States:
    """Chances to start in a state and to move between states, and how much likelier than overall each word is in a state."""

    start: np.ndarray
    move: np.ndarray
    say: np.ndarray

    @classmethod
    def random(cls, states: int, shares: np.ndarray, seed: int = 5) -> States:
        say = np.exp(np.random.default_rng(seed).normal(size=(len(shares), states)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, say / (shares @ say + 1 - shares.sum()))

    def likelihoods(self, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each sequence: the forward recursion, scaled at every step, over all sequences side by side."""
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[order], sizes[order]
        total, ahead = np.zeros(len(sizes)), None
        for step in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -step, "left"))
            said = self.say[ids[begins[:active] + step]]
            ahead = (np.broadcast_to(self.start, said.shape) if ahead is None else ahead[:active] @ self.move) * said
            scale = ahead.sum(axis=1)
            ahead = ahead / scale[:, None]
            total[:active] += np.log(scale)
        result = np.empty_like(total)
        result[order] = total
        return result

    def expected(self, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and words by state over segments of texts.

        ``first`` marks segments that begin a text. All others begin with the
        last token of the segment before, so every move counts once; that
        token itself counts in the segment before only.
        """
        order = np.argsort(-sizes, kind="stable")
        begins, sizes, first = begins[order], sizes[order], first[order]
        say, move = self.say.astype(np.float32), self.move.astype(np.float32)
        usual = np.linalg.matrix_power(self.move, 64)[0]
        active = [int(np.searchsorted(-sizes, -step, "left")) for step in range(int(sizes[0]))]
        ahead, said, scales = [], [], []
        for step, n in enumerate(active):
            said.append(say[ids[begins[:n] + step]])
            now = (np.where(first[:, None], self.start, usual).astype(np.float32) if not step else ahead[-1][:n] @ move) * said[-1]
            scales.append(now.sum(axis=1, keepdims=True))
            ahead.append(now / scales[-1])
        moves, spoken = np.zeros_like(self.move), np.zeros_like(self.say)
        behind, places, shares = np.ones((active[-1], len(move)), np.float32), [], []
        for step in range(len(active) - 1, -1, -1):
            if step + 1 < len(active):
                next_ = said[step + 1] * behind / scales[step + 1]
                moves += ahead[step][: active[step + 1]].T @ next_
                behind = np.concatenate((next_ @ move.T, np.ones((active[step] - active[step + 1], len(move)), np.float32)))
            places.append(ids[begins[: active[step]] + step])
            shares.append(ahead[step] * behind)
        places[-1], shares[-1] = places[-1][first], shares[-1][first]
        where, share = np.concatenate(places), np.concatenate(shares)
        for state in range(len(move)):
            spoken[:, state] = np.bincount(where, share[:, state], len(say))
        return shares[-1].sum(axis=0), moves * self.move, spoken


def _leanings(spoken: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How much likelier than overall words are in each state, from their expected counts by state; every word counts once more, as states usually share it."""
    return (spoken / usual + 1) / (spoken.sum(axis=1, keepdims=True) + 1)


def _runs(batch: pa.RecordBatch, tokens: int) -> Iterator[pa.RecordBatch]:
    """The texts of a batch in runs of about so many tokens; a longer text is a run of its own."""
    ends = batch.column("ids").offsets.to_numpy().astype(np.int64)
    run = (ends[1:] - ends[0] - 1) // tokens
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)), batch.num_rows]
    for start, end in itertools.pairwise(cuts):
        yield batch.slice(start, end - start)


def _ragged(batch: pa.RecordBatch, common: int, first: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of words, where texts begin and their sizes.

    Uncommon words are numbered on from the common ones over all texts, from
    ``first`` on in each text; without it they share one number.
    """
    column = batch.column("ids")
    ends = column.offsets.to_numpy().astype(np.int64)
    ids = column.values.to_numpy()[ends[0] : ends[-1]].astype(np.int64)
    if first is None:
        np.minimum(ids, common, out=ids)
    else:
        ids += np.where(ids >= common, np.repeat(first, np.diff(ends)), 0)
    return ids, ends[:-1] - ends[0], np.diff(ends)


def _segments(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where segments begin, their sizes, and which of them begin a text; neighbours share a token."""
    parts = np.maximum(-(-(sizes - 1) // SEGMENT), 1)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    own = np.repeat(begins, parts) + nth * SEGMENT
    return own, np.minimum(np.repeat(begins + sizes, parts) - own, SEGMENT + 1), nth == 0


def _expectations(model: States, last: bool):
    """Expected counts of one round, added up in each task.

    The model's last word stands for all uncommon ones. In the ``last`` round,
    the uncommon words of each text are counted for themselves as well.
    """
    common, states = len(model.say) - 1, len(model.start)
    names = ["row", "word", "n", *(f"s{n}" for n in range(states))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((1, states)), np.zeros((states, states)), np.zeros_like(model.say)]
        for part in itertools.chain.from_iterable(_runs(batch, TOKENS) for batch in batches):
            now, first = model, None
            if last:
                rare, first = part.column("rare").flatten(), part.column("rare").offsets.to_numpy().astype(np.int64)
                first = first[:-1] - first[0]
                now = replace(model, say=np.vstack((model.say[:common], np.repeat(model.say[common:], len(rare), axis=0))))
            ids, begins, sizes = _ragged(part, common, first)
            own, long, opens = _segments(begins, sizes)
            heard = np.zeros_like(now.say)
            for at in range(0, len(own), SIDE_BY_SIDE):
                block = slice(at, at + SIDE_BY_SIDE)
                starts, moves, spoken = now.expected(ids, own[block], long[block], opens[block])
                sums[0] += starts
                sums[1] += moves
                heard += spoken
            sums[2][:common] += heard[:common]
            sums[2][common] += heard[common:].sum(axis=0)
            if last and len(rare):
                times = np.bincount(ids, minlength=len(heard))[common:]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(rare), pa.int64()), rare, pa.array(times), *(pa.array(c, pa.float32()) for c in heard[common:].T)], names)
        # Words are numbered from 0, the start and moves from -1 down.
        table, keys = np.vstack((sums[2], sums[0], sums[1])), np.concatenate((np.arange(common + 1), -1 - np.arange(states + 1)))
        used = table.any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.nulls(used.sum(), pa.binary()), pa.nulls(used.sum(), pa.int64()), *(pa.array(c, pa.float32()) for c in table[used].T)], names)

    return run


def _trained(model: States, encoded: DataFrame, last: bool) -> tuple[States, np.ndarray, DataFrame]:
    """One Baum-Welch round over all texts: the new model, the usual share of each state, and the expected counts."""
    states, words_ = len(model.start), len(model.say)
    names = [f"s{n}" for n in range(states)]
    rows = encoded.select("ids", *(["rare"] if last else [])).mapInArrow(_expectations(model, last), "row long, word binary, n long, " + ", ".join(f"{n} float" for n in names))
    sums = written(rows.groupBy("row", "word").agg(F.sum("n").alias("n"), *(F.sum(n).cast("float").alias(n) for n in names)), "expected-counts")
    found = sums.where("row is not null").select("row", *names).toArrow()
    table = np.zeros((words_ + states + 1, states))
    # Negative numbers count from the end of the table.
    table[found["row"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    start, move, usual = table[-1] + SMOOTHING, table[-2 : -2 - states : -1] + SMOOTHING, table[:words_].sum(axis=0) + 1e-9
    usual = usual / usual.sum()
    return States(start / start.sum(), move / move.sum(axis=1, keepdims=True), _leanings(table[:words_], usual)), usual, sums


def _common(counts: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """The most frequent words, numbered, and how often each was seen: all above a count that at most ``COMMON`` words reach."""
    least, many = 1, 0
    for n, words_ in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        many += words_
        if many > COMMON:
            least = n + 1
            break
    found = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return {word: n for n, word in enumerate(found["word"].to_pylist())}, found["n"].to_numpy().astype(float)


def _form(states: int) -> np.dtype:
    """What travels to the texts for each of their uncommon words: how often training met it, and its share in each state."""
    return np.dtype([("n", "<i8"), ("shares", "<f2", (states,))])


def _packed(states: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken = np.column_stack([batch.column(f"s{n}").to_numpy() for n in range(states)])
            known = np.empty(batch.num_rows, _form(states))
            known["n"], known["shares"] = batch.column("n").to_numpy(), spoken / np.maximum(spoken.sum(axis=1, keepdims=True), 1e-9)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(known.itemsize), len(known), [None, pa.py_buffer(known.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("word"), packed.cast(pa.binary())], ["word", "known"])

    return run


def _known(encoded: DataFrame, sums: DataFrame, states: int) -> DataFrame:
    """Per text, those of its uncommon words that training met, by their place among them."""
    counts = sums.where("word is not null").drop("row").mapInArrow(_packed(states), "word binary, known binary")
    uses = encoded.select("text_row", F.posexplode("rare").alias("place", "word")).join(counts, "word")
    return uses.groupBy("text_row").agg(F.collect_list(F.struct("place", "known")).alias("known"))


def score_texts(docs: DataFrame, held_out: Column, states: int = 6, rounds: int = 4) -> DataFrame:
    """Score all texts with a model learned from those that aren't ``held_out``.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Rows are scored
    each for themselves, also those without an id or with a repeated one. Tokens are
    the words, A-Z in lower case, and an end. Returns ``doc_id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the model), both
    log10 probabilities of the text.

    States learn how often they say each word of the training texts. What the
    ``COMMON`` words lean to travels with the tasks. All other words lean
    alike until the last round, which counts each of them for itself; these
    counts grow with the corpus and stay in a table that is joined to the
    texts for scoring. Training cuts texts into segments; scoring runs over
    whole texts. Without any training text, all words count as unseen.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("text_row"), "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("body"))
    counts = written(texts.where("not held_out").mapInArrow(_counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    numbers, seen = _common(counts)
    discard(counts)
    encoded = written(texts.mapInArrow(_numbered(numbers), "text_row long, doc_id long, held_out boolean, ids array<int>, rare array<binary>"), "numbered-words")
    others = max(total - seen.sum(), 0) + 1
    model, sums = States.random(states, np.append(seen + 1, others) / (total + kinds + 1)), None
    for left in range(rounds - 1, -1, -1):
        discard(sums)
        model, usual, sums = _trained(model, encoded.where("not held_out"), last=not left)
    known = written(_known(encoded, sums, states), "known-words")
    discard(sums)
    scored = encoded.withColumn("rare", F.size("rare")).join(known, "text_row", "left").mapInArrow(
        _scored(model, usual, seen, math.log10(total + kinds + 1)), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


class _Numbers(dict):
    """Numbers of the common words; other words get the next ones until :meth:`others` lists and forgets them."""

    def __init__(self, common: dict[bytes, int]) -> None:
        super().__init__(common)
        self.met: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.met.append(word)
        number = self[word] = len(self)
        return number

    def others(self) -> list[bytes]:
        met, self.met = self.met, []
        for word in met:
            del self[word]
        return met


def _numbered(numbers: dict[bytes, int]):
    """Texts as numbers of common words; a text's other words are listed and numbered on from there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Numbers(numbers)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, ends, rare = [], [0], []
                for text in part.column("body"):
                    tokens = [*words(text.as_py()), END]
                    ids.append(np.fromiter(map(known.__getitem__, tokens), np.int32, len(tokens)))
                    ends.append(ends[-1] + len(tokens))
                    rare.append(known.others())
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_row"), part.column("doc_id"), part.column("held_out"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))), pa.array(rare, pa.list_(pa.binary()))],
                    ["text_row", "doc_id", "held_out", "ids", "rare"],
                )

    return run


def _scored(model: States, usual: np.ndarray, seen: np.ndarray, total_log: float):
    """Tokens, known tokens and both scores of each text; the model's adds to the other what the states know of the words' order."""
    form = _form(len(usual))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(_runs(batch, 4 * TOKENS) for batch in batches):
            uncommon, known = part.column("rare").to_numpy().astype(np.int64), part.column("known")
            first = np.cumsum(uncommon) - uncommon
            ids, begins, sizes = _ragged(part, len(seen), first)
            rare = np.zeros(uncommon.sum(), form)
            met = known.flatten()
            place = met.field("place").to_numpy() + np.repeat(first, pc.fill_null(pc.list_value_length(known), 0).to_numpy())
            rare[place] = np.frombuffer(b"".join(met.field("known").to_pylist()), form)
            times = np.concatenate((seen, rare["n"]))[ids]
            base = np.add.reduceat(np.log10(times + 1) - total_log, begins)
            say = np.vstack((model.say[:-1], _leanings(rare["n"][:, None] * rare["shares"].astype(float), usual)))
            forward = replace(model, say=say).likelihoods(ids, begins, sizes) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(sizes), pa.array(np.add.reduceat((times > 0).astype(np.int64), begins)), pa.array(base), pa.array(base + forward)],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
            )

    return run
