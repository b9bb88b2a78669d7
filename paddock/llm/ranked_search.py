"""Rank whole documents for query texts: group documents by the terms they match, best groups first."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import written

BLOCK_ITEMS = 5_000
BLOCK_CHARS = 4_000_000
BLOCK_DOCS = 16_384
LENGTH_SHARE = 75  # per cent of the length correction that follows a document's own length
_SCALE = 1_000_000_000
# Everything in ASCII but digits and letters separates terms; A-Z fold to a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def _postings(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                counts = Counter(map(vocabulary.get, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "length", "terms", "times"])

    return run


class _Block:
    """Documents of a task as one bitmap and one list of gains per term."""

    def __init__(self, batch: pa.Table, docs: int, total: int) -> None:
        self.ids = batch.column("doc_id").to_numpy()
        lengths = batch.column("length").to_numpy()
        norm = 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * lengths * docs // total)
        lists, times = batch.column("terms").combine_chunks(), batch.column("times").combine_chunks()
        owner = np.repeat(np.arange(len(self.ids)), np.diff(lists.offsets.to_numpy()))
        term, tf = lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        gain = _SCALE * tf // (1000 * tf + norm[owner])
        self.owner, self.gain = owner[order], gain[order]
        names, starts = np.unique(term[order], return_index=True)
        self.stretch = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)], strict=True), strict=True))

    def best(self, weights: list[tuple[int, int]], wanted: int, floor: int) -> list[tuple[int, int]]:
        """``score, doc_id`` of the ``wanted`` best documents that reach ``floor``, some others too.

        Documents are grouped by their mask of matched terms. A mask's highest
        possible score adds up the largest gain of each of its terms; masks are
        taken from the highest down until no further one can reach the best
        ``wanted`` scores so far.
        """
        held = [(w, *self.stretch[t]) for t, w in weights if t in self.stretch and w > 0]
        if not held:
            return []
        bits = np.zeros((len(held), len(self.ids)), bool)
        for k, (_, start, end) in enumerate(held):
            bits[k, self.owner[start:end]] = True
        matched = np.flatnonzero(bits.any(axis=0))
        masks = np.packbits(bits[:, matched], axis=0).T
        distinct, group = np.unique(np.ascontiguousarray(masks).view(np.dtype((np.void, masks.shape[1]))).ravel(), return_inverse=True)
        present = np.unpackbits(distinct.view(np.uint8).reshape(len(distinct), -1), axis=1, count=len(held))
        most = present @ np.array([w * self.gain[start:end].max() for w, start, end in held])
        order = np.argsort(-most, kind="stable")
        members, first = np.argsort(group, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(group))))
        place, found, taken, step = np.empty(len(self.ids), np.int64), [], 0, 64
        while taken < len(order) and most[order[taken]] >= floor:
            now = order[taken : taken + step]
            rows = matched[np.concatenate([members[first[g] : first[g + 1]] for g in now])]
            place[:] = -1
            place[rows] = np.arange(len(rows))
            scores = np.zeros(len(rows), np.int64)
            for w, start, end in held:
                at = place[self.owner[start:end]]
                scores[at[at >= 0]] += w * self.gain[start:end][at >= 0]
            found += zip(scores.tolist(), self.ids[rows].tolist(), strict=True)
            found = _top(found, wanted)
            floor = max(floor, found[-1][0] if len(found) == wanted else 0)
            taken += step
            step *= 4
        return found


def _top(found: list[tuple[int, int]], wanted: int) -> list[tuple[int, int]]:
    """The highest scores above 0; the smaller id first among equals."""
    return sorted((f for f in found if f[0] > 0), key=lambda f: (-f[0], f[1]))[:wanted]


_FOUND = "item_id long, doc_id long, score long"


def _rank(items: list[tuple[int, list[tuple[int, int]]]], docs: int, total: int, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]

        def search(held: list[pa.RecordBatch]) -> None:
            block = _Block(pa.Table.from_batches(held), docs, total)
            for k, (_, weights) in enumerate(items):
                floor = best[k][-1][0] if len(best[k]) == wanted else 1
                found = block.best(weights, wanted, floor)
                if found:
                    best[k] = _top(best[k] + found, wanted)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_DOCS:
                search(held)
                held = []
        if held:
            search(held)
        rows = [(item, doc, score) for (item, _), own in zip(items, best, strict=True) for score, doc in own]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return run


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size; of several texts under one id the first in code-point order counts."""
    block, chars = [], 0
    for row in items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text")).toLocalIterator():
        block.append((row.item_id, row.text))
        chars += len(row.text or "")
        if chars >= BLOCK_CHARS or len(block) >= BLOCK_ITEMS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int, str]], wanted: int) -> DataFrame:
    asked = [(item, Counter(terms(text))) for item, text in block]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*(own for _, own in asked))))}
    postings = written(docs.select("doc_id", "text").mapInArrow(_postings(vocabulary), "doc_id long, length long, terms array<int>, times array<int>"), "term-postings")
    docs_with_terms, total = postings.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_by = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weight = {t: math.floor(1000 * math.log((2 * docs_with_terms + 2) / (2 * df + 1))) for t, df in held_by.items()}
    weights = [(item, [(vocabulary[t], n * weight.get(vocabulary[t], 0)) for t, n in own.items()]) for item, own in asked]
    return postings.where("size(terms) > 0 and doc_id is not null").mapInArrow(_rank(weights, docs_with_terms, max(1, total), wanted), _FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` best documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score`` for scores above 0, the highest
    first, the smaller ``doc_id`` first among equals. A term counts more the
    fewer documents hold it and the more often it stands in the document,
    less so in long ones; terms that an item repeats count each time.

    Each task turns its documents into one bitmap per term, groups them for an
    item by the terms they match, and scores the groups from the highest
    possible score down until no further one can reach the best found. Tasks
    return at most ``wanted`` rows an item. Items are a query set: they are
    taken in blocks of bounded size, each searched against all documents.

    Null and empty texts match nothing. Documents without an id are left out of
    the results but count in the statistics; repeated rows are ranked each.
    """
    found = [_search_block(docs, block, wanted) for block in _item_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.select("item_id", "rank", "doc_id", "score")
