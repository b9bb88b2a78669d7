"""Find benchmark items inside documents by size-partitioned MinHash containment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.words import WordHashes, multipliers, shingles, words

ORDERS = 32
BLOCK_CHARS = 4_000_000
CHUNK = 65_536
_MATCHES = "doc_id long, item_id long, shared long, item_shingles long, containment double"


def _folded(text: str | None) -> list[bytes]:
    return words((text or "").lower().encode())


class _Items:
    """One block of items: their shingles, and per size class and order the values that find them."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int) -> None:
        self.ids, self.members, self.tables = [], [], {}
        self.factors = multipliers(ORDERS)
        hashes, classes = WordHashes(), {}
        for item, text in items:
            tokens = _folded(text)
            if len(tokens) >= shingle_words:
                runs = shingles(hashes.of(tokens), shingle_words)
                classes.setdefault(1 << int(len(runs) - 1).bit_length(), []).append(len(self.ids))
                self.ids.append(item)
                self.members.append(np.unique(runs))
        for width, own in classes.items():
            least = np.array([[(short(self.members[i]) * f).min() for i in own] for f in self.factors], np.uint32)
            likely = np.zeros((ORDERS, 1 << 16), bool)
            for k in range(ORDERS):
                likely[k, least[k] & 0xFFFF] = True
            self.tables[width] = (np.array(own), least, likely)

    def candidates(self, runs: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of document and item, by position, where a window of the document agrees with the item in some order."""
        found, low = set(), short(runs)
        for k, factor in enumerate(self.factors):
            least, span = low * factor, 1  # least[i]: minimum of the span from i on
            for width in sorted(self.tables):
                own, values, likely = self.tables[width]
                while span < min(width, len(runs)):
                    step = min(span, len(least) - 1)
                    least = np.minimum(least[: len(least) - step], least[step:])
                    span += step
                stride = max(1, width // 4)
                windows = least[::stride]
                if len(least) > stride:  # a window is one stride longer than the largest item of the class
                    windows = np.minimum(windows[: len(least[stride::stride])], least[stride::stride])
                for at in np.flatnonzero(likely[k][windows & 0xFFFF]):
                    for i in own[values[k] == windows[at]]:
                        first, last = np.searchsorted(starts, (at * stride, at * stride + span + stride - 1), "right") - 1
                        found.update((d, int(i)) for d in range(first, last + 1))
        return found


def short(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(32)).astype(np.uint32)


def _search(items: _Items, shingle_words: int, least: float):
    def matches(docs: list[int], parts: list[np.ndarray]) -> Iterator[tuple]:
        starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1]))
        for d, i in sorted(items.candidates(np.concatenate(parts), starts)):
            size = len(items.members[i])
            shared = int(np.isin(items.members[i], parts[d]).sum())
            if shared >= least * size:
                yield docs[d], items.ids[i], shared, size, shared / size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, docs, parts, total = [], [], [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                tokens = _folded(text.as_py())
                if len(tokens) >= shingle_words:
                    docs.append(doc)
                    parts.append(shingles(hashes.of(tokens), shingle_words))
                    total += len(parts[-1])
                if total >= CHUNK:
                    rows += matches(docs, parts)
                    docs, parts, total = [], [], 0
            rows += matches(docs, parts) if parts else []
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [c.split()[0] for c in _MATCHES.split(", ")])

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of whose word shingles it holds at least the share ``containment``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Returns
    ``doc_id, item_id, shared, item_shingles, containment``, one row per pair
    of rows that match. Letters are lower-cased.

    Items are partitioned by size into powers of two. Whole documents are
    searched through overlapping windows a little longer than the items of a
    class, so that an item fills a good part of some window however long the
    document is, and its MinHash values then recur there: a full copy is missed
    with a chance below one in a million. Every hit is checked on the exact
    shingles. Items are a query set: they are taken in blocks of bounded size,
    each searched against all documents, so their number has no limit.

    Null texts, and texts or items with fewer words than a shingle, match nothing.
    """
    found = [
        docs.select("doc_id", "text").mapInArrow(_search(_Items(block, shingle_words), shingle_words, containment), _MATCHES)
        for block in _blocks(items)
    ]
    return reduce(DataFrame.union, found)


def without_benchmark(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; those without an id stay."""
    held = benchmark_matches(docs, items, shingle_words, containment).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
