"""Remove passages that documents repeat, found as runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import WordHashes, words
from paddock.session import written

SENTENCE = re.compile(rb"[^.!?\n]*(?:[.!?]+\s*|\n\s*|\Z)")
WORD = re.compile(rb"\S+\s*")
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def sentences(text: bytes) -> list[bytes]:
    """The text cut after sentence ends and line breaks; joined, the parts are the text."""
    return [part for part in SENTENCE.findall(text) if part]


def _inner_cuts(sizes: np.ndarray, tokens: np.ndarray, min_sentences: int, min_words: int) -> np.ndarray:
    """Where sentences of more than ``min_words`` words are cut inside, counted in words from the start of the text.

    They are cut after each word whose hash is the lowest around it, so that a
    passage is cut alike wherever in a sentence it stands. Pieces that are still
    too long, as where few words alternate, are cut by length, so that every
    such sentence has at least ``min_sentences`` pieces.
    """
    cut = np.repeat(sizes > min_words, sizes)
    ends, at = np.cumsum(sizes), np.flatnonzero(cut)
    if not len(at):
        return at
    longest = max(1, min_words // max(1, min_sentences - 1))
    reach = max(1, longest // 4)
    place = at + reach * (np.repeat(np.arange(len(sizes)), sizes)[at] + 1)
    around = np.full(len(tokens) + reach * (len(sizes) + 1), 2**64 - 1, np.uint64)
    around[place] = own = tokens[at]
    lowest = np.ones(len(at), bool)
    for k in range(1, reach + 1):
        lowest &= (own < around[place - k]) & (own <= around[place + k])
    cuts = np.setdiff1d(at[lowest] + 1, ends)
    bounds = np.union1d(cuts, np.append(ends, 0))
    wide = np.flatnonzero((np.diff(bounds) > longest) & cut[bounds[:-1]])
    return np.sort(np.concatenate((cuts, *(np.arange(bounds[n] + longest, bounds[n + 1], longest) for n in wide))))


def _parts(text: bytes, hashes: WordHashes, min_sentences: int, min_words: int) -> list[bytes]:
    """The sentences of a text, long ones in pieces; joined, the parts are the text."""
    whole = sentences(text)
    tokens = [words(s) for s in whole]
    sizes = np.array([len(t) for t in tokens], np.int64)
    cuts, ends, parts = _inner_cuts(sizes, hashes.of([w for t in tokens for w in t]), min_sentences, min_words), np.cumsum(sizes), []
    for sentence, begin, end in zip(whole, ends - sizes, ends, strict=True):
        inner = cuts[np.searchsorted(cuts, begin, "right") : np.searchsorted(cuts, end)] - begin
        stops = [m.end() for m in WORD.finditer(sentence)] if len(inner) else []
        parts += [sentence[a:b] for a, b in pairwise([0, *(stops[n - 1] for n in inner), len(sentence)])]
    return parts


def _runs(text: bytes, hashes: WordHashes, min_sentences: int, min_words: int, powers: list[np.ndarray]):
    """The shortest runs with enough parts and words that start or end with each part: start, end and two hashes of their words."""
    parts = [words(s) for s in sentences(text)]
    sizes = np.array([len(p) for p in parts], np.int64)
    tokens = hashes.of([w for p in parts for w in p])
    ends = np.sort(np.concatenate((np.cumsum(sizes), _inner_cuts(sizes, tokens, min_sentences, min_words))))
    begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    stop = np.searchsorted(ends, begins + min_words) + 1
    stop = np.maximum(stop, np.arange(len(ends)) + min_sentences)
    start = np.searchsorted(begins, ends - min_words, "right") - 1
    start = np.minimum(start, np.arange(len(ends)) + 1 - min_sentences)
    first, last = np.flatnonzero((stop <= len(ends)) & (ends > begins)), np.flatnonzero((start >= 0) & (ends > begins))
    # Most runs are the shortest from both ends.
    both = np.unique(np.concatenate((first * (len(ends) + 1) + stop[first], start[last] * (len(ends) + 1) + last + 1)))
    start, stop = np.divmod(both, len(ends) + 1)
    found = []
    for factor, inverse in powers:
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens * _powers(factor, len(tokens)), dtype=np.uint64)))
        found.append(((sums[ends[stop - 1]] - sums[begins[start]]) * _powers(inverse, len(tokens) + 1)[begins[start]]).view(np.int64))
    return start, stop, found


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(max(count, 1), factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)[:count]


def _spans(min_sentences: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        powers = [(f, pow(f, -1, 2**64)) for f in _FACTORS]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = [[np.empty(0, np.int64)] for _ in range(5)]
                part = batch.slice(at, 500)
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("body"), strict=True):
                    start, stop, keys = _runs(text.as_py(), hashes, min_sentences, min_words, powers)
                    for column, values in zip(columns, (np.full(len(start), doc), start, stop, *keys), strict=True):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["doc_id", "start", "stop", "high", "low"])

    return run


def _cut(min_sentences: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts, gone = [], []
            for body, spans in zip(batch.column("body"), batch.column("spans"), strict=True):
                if not spans.is_valid:
                    texts.append(body.as_py())
                    gone.append(0)
                    continue
                covered = {n for s in spans.as_py() for n in range(s["start"], s["stop"])}
                parts = _parts(body.as_py(), hashes, min_sentences, min_words)
                texts.append(b"".join(p for n, p in enumerate(parts) if n not in covered))
                gone.append(len(covered))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_removed", "text"])

    return run


def _frequent(spans: DataFrame) -> list[int]:
    """At most a thousand hashes of runs that make up much of ``spans``, told by a sample of the rows.

    It only decides how rows are dealt out, so that no task gets all rows of one passage.
    """
    drawn = spans.sample(0.01, seed=1).groupBy("high").count().where("count >= 20")
    return [row.high for row in drawn.orderBy(F.desc("count"), "high").limit(1000).collect()]


def _later(spans: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` of all runs that stand somewhere earlier.

    The rows are dealt out once, for finding first places and for meeting
    them. A frequent run's rows go to as many places as there are partitions,
    and its first place is made known in each.
    """
    places = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often, key = F.col("high").isin(_frequent(spans)), ["high", "low", "place"]
    place = F.when(often, F.coalesce(F.pmod(F.hash("doc_id"), F.lit(places)), F.lit(0))).otherwise(0)
    dealt = spans.where("high is not null and low is not null").withColumn("place", place).repartition(*key)
    # Whether a run is frequent is told by the aggregate: a filter on its hash would move below the exchange and make three of it.
    first = dealt.groupBy(*key).agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"), F.count("*").alias("n"), F.bool_or(often).alias("often"))
    joint = first.where("often").groupBy("high", "low").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    joint = joint.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    first = first.where("not often").drop("often").unionByName(joint).where("n > 1").drop("n")
    return dealt.join(first, key).where("doc_id <> first.doc_id or start >= first.stop").select("doc_id", "start", "stop")


def drop_repeated_spans(docs: DataFrame, min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """Remove sentences covered by a run that stands earlier in the same or another document.

    Returns one row per row of ``docs(doc_id, text)``: ``doc_id``,
    ``n_removed`` (sentences taken out, long ones counted by their pieces) and
    ``text`` (what is left; unchanged where nothing repeats). "Earlier" means a
    smaller id, or the same id and a run that ends before this one starts, so
    every repeated passage survives once.

    For each sentence, the shortest runs of at least ``min_sentences``
    sentences and ``min_words`` words that start and that end with it are
    hashed; runs are compared over all documents without regard to the case of
    A-Z or to white space. The runs cover every sentence of a passage, also
    short ones at its end, and short phrases that recur by chance are left
    alone. A sentence of more than ``min_words`` words is
    cut into pieces that count as sentences, so it goes also where it repeats
    alone, and so do passages of text without sentence marks, up to the pieces
    at their edges. Null and empty texts, and documents without an id, come
    back as they are.
    """
    texts = docs.where("doc_id is not null and text <> ''").select("doc_id", F.col("text").cast("binary").alias("body"))
    spans = written(
        texts.mapInArrow(_spans(min_sentences, min_words), "doc_id long, start long, stop long, high long, low long"), "sentence-runs"
    )
    later = written(_later(spans).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "later-runs")
    whole = docs.select("doc_id", F.col("text").cast("binary").alias("body")).join(later, "doc_id", "left")
    return whole.mapInArrow(_cut(min_sentences, min_words), "doc_id long, n_removed long, text string")
