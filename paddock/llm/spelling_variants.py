"""Group the spellings of a word: a trie over letter counts finds all words one edit away."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import written

# One trie level per group, the most telling letters first; letters outside all groups share the last level.
LETTER_GROUPS = ("e", "n", "a", "i", "r", "t", "s", "o", "dl", "uc", "hm", "gbp", "fvwk", "jqxyz")
LEVELS = len(LETTER_GROUPS) + 1
_LEVEL = np.array([next((level for level, group in enumerate(LETTER_GROUPS) if chr(b) in group), LEVELS - 1) for b in range(256)])
# In Latin-1 a letter is one byte; all but A-Z, a-z and À-ÿ separate words, and A-Z fold to a-z.
_FOLD = bytes(b if b > 191 or (b < 128 and chr(b).isalpha()) else 32 for b in range(256)).lower()
CHARS_HELD = 32_000_000
SHARD_WORDS = 10_000
SMALL_NODE = 6
_BYTES = np.array([1 << 8 * k for k in range(8)], np.uint64)


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has, one row a word."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    level = _LEVEL[np.frombuffer("".join(words).encode("latin-1", "replace"), np.uint8)]
    return np.bincount(row * LEVELS + level, minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def one_edit(a: str, b: str) -> bool:
    """Whether two different words become equal by inserting, deleting or replacing one letter."""
    if len(a) > len(b):
        a, b = b, a
    at = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _slips(doc: str, lengths: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """The crc32 of ``<doc>:<word>`` for many words at once.

    A start value goes through a checksum independently of the bytes that
    follow, so its effect is worked out once per length and added by xor.
    """
    start = zlib.crc32(f"{doc}:".encode())
    distinct, at = np.unique(lengths, return_inverse=True)
    return checksums ^ np.array([zlib.crc32(bytes(n), start) ^ zlib.crc32(bytes(n)) for n in distinct.tolist()], np.int64)[at]


def _words_of(docs: list[str], texts: list[bytes], slip: int) -> pa.RecordBatch:
    """Count the words of some folded texts, with their slips."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string())))
    found = split.flatten().dictionary_encode()
    words, which = found.dictionary.view(pa.large_binary()).to_pylist(), found.indices.to_numpy()
    encoded = [w.decode("latin-1").encode() for w in words]
    slipped: Counter[bytes] = Counter()
    if slip:
        lengths, checksums = np.array([len(w) for w in encoded], np.int64), np.array([zlib.crc32(w) for w in encoded], np.int64)
        kept = np.ones(len(which), bool)
        bounds = split.offsets.to_numpy()
        for doc, start, end in zip(docs, bounds[:-1], bounds[1:], strict=True):
            own = which[start:end]
            h = _slips(doc, lengths[own], checksums[own])
            slips = (h % slip == 0) & (lengths[own] > 0)  # a blank text splits into one empty word
            kept[start:end] = ~slips
            for k in np.flatnonzero(slips):
                word = words[own[k]]
                at = int(h[k]) % len(word)
                slipped[(word[:at] + word[at + 1 :]).decode("latin-1").encode()] += 1
        which = which[kept]
    counts = np.bincount(which, minlength=len(words)).tolist() + list(slipped.values())
    return pa.RecordBatch.from_arrays([pa.array(encoded + list(slipped), pa.binary()).view(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])


def _count(slip: int):
    """Count words in a task, with one letter left out of every ``slip``-th word by checksum (0: never)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True):
                docs.append(doc)
                texts.append((text.as_py() or "").encode("latin-1", "replace").translate(_FOLD))
                held += len(texts[-1])
                if held >= CHARS_HELD:
                    yield _words_of(docs, texts, slip)
                    docs, texts, held = [], [], 0
        if texts:
            yield _words_of(docs, texts, slip)

    return run


def word_counts(docs: DataFrame, slip: int = 0) -> DataFrame:
    """``word, n``: the runs of letters (A-Z, À-ÿ) in whole texts, A-Z lower-cased, with their number.

    With ``slip``, simulated typing slips go into the counts: where ``slip``
    divides the crc32 ``h`` of ``<doc_id>:<word>``, the letter at ``h`` modulo
    the word's length is left out. Null texts have no words; a null id is the
    empty text. Words left without letters are dropped.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.col("text").alias("text"))
    counted = rows.mapInArrow(_count(slip), "word string, n long")
    return counted.where("word <> '' and n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def _route(depth: int):
    """Send each word to its own shard of the trie, and to every later one that an edit can lead to."""
    moves = [m for m in product((-1, 0, 1), repeat=depth) if m.count(1) < 2 and m.count(-1) < 2 and m >= (0,) * depth]
    factors = np.random.default_rng(11).integers(0, 2**62, depth, np.int64) * 2 + 1  # a shard's name: its counts, mixed into 64 bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = letter_counts(batch.column("word").to_pylist())[:, :depth]
            for move in moves:
                rows = np.flatnonzero((prefix + move >= 0).all(axis=1))
                shards, own = ((prefix[rows] + move) * factors).sum(axis=1), np.full(len(rows), not any(move))
                yield pa.RecordBatch.from_arrays([pa.array(shards), *batch.take(pa.array(rows)).columns, pa.array(own)], ["shard", "word", "n", "own"])

    return run


class _Ends:
    """The first and last eight letters of words, packed, to rule out most pairs before they are verified."""

    def __init__(self, words: list[str]) -> None:
        cut = [w.encode("latin-1", "replace") for w in words]
        self.heads, self.tails = (np.array([int.from_bytes(c) for c in part], np.uint64) for part in (
            [w[:8].ljust(8, b"\0") for w in cut], [w[:-9:-1].ljust(8, b"\0") for w in cut]))
        self.lengths = np.array([len(w) for w in words])

    def may_be_near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Near words agree but for one letter: in front of it and behind it."""
        front, back = (8 - np.searchsorted(_BYTES, part[a] ^ part[b], "right") for part in (self.heads, self.tails))
        return (front == 8) | (back == 8) | (front + back >= np.maximum(self.lengths[a], self.lengths[b]) - 1)


class LetterTrie:
    """Words arranged by their letter counts, one group of letters a level; a node is a stretch of the sorted counts."""

    def __init__(self, counts: np.ndarray) -> None:
        self.order = np.lexsort(counts.T[::-1])
        self.counts = counts[self.order]

    def near(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of the trie and of ``asked`` whose counts differ by one surplus and one deficit at most.

        The search goes down depth first. All asked words enter together, and
        each leaves a branch once its surplus or its deficit is overspent.
        """
        none = np.zeros(len(asked), np.int16)
        stack = [(0, 0, len(self.counts), np.arange(len(asked)), none, none)]
        while stack:
            level, low, high, who, more, less = stack.pop()
            if high - low <= SMALL_NODE or level == LEVELS:
                apart = self.counts[low:high, None, level:] - asked[None, who, level:]
                fits = (np.maximum(apart, 0).sum(axis=2) + more <= 1) & (np.maximum(-apart, 0).sum(axis=2) + less <= 1)
                leaf, at = np.nonzero(fits)
                if len(leaf):
                    yield self.order[low + leaf], who[at]
                continue
            column = self.counts[low:high, level]
            starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
            for start, end in zip(starts, [*starts[1:], high - low], strict=True):
                apart = column[start] - asked[who, level]
                surplus, deficit = more + np.maximum(apart, 0), less + np.maximum(-apart, 0)
                left = (surplus <= 1) & (deficit <= 1)
                if left.any():
                    stack.append((level + 1, low + start, low + end, who[left], surplus[left], deficit[left]))


_NEAR = "word string, n_near long, rank struct<less: long, form: string>"


def _search(shard: pa.Table) -> pa.Table:
    """For each word of a shard, how many others are one edit away here, and the most frequent of them."""
    shard = shard.sort_by([("n", "descending"), ("word", "ascending")])
    words, own = shard.column("word").to_pylist(), shard.column("own").to_numpy()
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if own.any():
        counts, ends, inside = letter_counts(words).astype(np.int16), _Ends(words), np.flatnonzero(own)
        for leaf, asked in LetterTrie(counts[inside]).near(counts):
            a = inside[leaf]
            keep = ~own[asked] | (a < asked)  # the shard's own words meet each other once
            a, b = a[keep], asked[keep]
            maybe = ends.may_be_near(a, b)
            for i, k in zip(a[maybe].tolist(), b[maybe].tolist(), strict=True):
                if one_edit(words[i], words[k]):
                    near[i] += 1
                    near[k] += 1
                    best[i], best[k] = min(best[i], k), min(best[k], i)
    found = np.flatnonzero(near)
    form = shard.take(pa.array(best[found]))
    ranks = pa.StructArray.from_arrays([pa.array(-form.column("n").to_numpy()), form.column("word").combine_chunks()], ["less", "form"])
    return pa.table({"word": shard.column("word").take(pa.array(found)), "n_near": pa.array(near[found]), "rank": ranks})


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word of ``forms(word, form)`` ends.

    Each pass doubles the steps taken. A form is at least twice as frequent as
    its word, so chains are short and have no loops.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = written(reached.join(further, "root", "left").select("word", "root", "further"), "spelling-roots")
        reached = ahead.select("word", F.coalesce("further", "root").alias("root"))
        if ahead.where("further is not null").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Lead each word of ``words(word, n)`` to its usual spelling.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced letter. Returns ``word, form, root, n, n_near, form_n``: ``n_near``
    counts the near words; ``form`` is the most frequent of them (the first in
    code-point order among equals) if it is at least ``ratio`` (2 or more) times
    as frequent, with its ``form_n``, else both are null; ``root`` is where
    following the forms ends, the word itself if it has none.

    One edit changes at most one letter group's count upwards and one
    downwards, so words are kept in a trie by these counts. The trie's upper
    levels are dealt out as shards, deeper ones for more words. A word is looked
    up in the shards that one edit can reach, and each shard returns one row per
    word, never its pairs. Words are distinct and not null, as
    :func:`word_counts` returns them; an empty table gives an empty result.
    """
    words = written(words.select("word", "n"), "spelling-words")
    depth = min(LEVELS, max(1, math.ceil(math.log(max(1, words.count()) / SHARD_WORDS, 3))))
    near = words.mapInArrow(_route(depth), "shard long, word string, n long, own boolean").groupBy("shard").applyInArrow(_search, _NEAR)
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("rank").alias("rank"))
    usual = -F.col("rank.less") >= ratio * F.col("n")
    found = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("rank.form")).alias("form"), F.when(usual, -F.col("rank.less")).alias("form_n")),
        "spelling-forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
