"""Reversible removal of lines that many documents repeat."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.cuckoo import CuckooFilter
from paddock.session import written

BLANKS = " \t\n\r\x0b\x0c"
KEYS_PER_SHARD = 100_000
SALTS = 8
_LINES = "doc_id long, line_no int, high long, low long, first boolean"


def _keyed(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, at, keys, first = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                seen = set()
                for n, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= min_chars and len(line := line.strip(BLANKS)) >= min_chars:
                        key = xxhash.xxh3_128_digest(line.encode().lower())
                        docs.append(doc)
                        at.append(n)
                        keys.append(key)
                        first.append(key not in seen)
                        seen.add(key)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(at, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(first, pa.bool_())],
                ["doc_id", "line_no", "high", "low", "first"],
            )

    return run


def _updated(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Add and remove one shard's keys; both frames hold only that shard."""
    shard = (old if len(old) else changes)["shard"].iloc[0]
    kept = CuckooFilter.from_bytes(list(old["tables"].iloc[0])) if len(old) else CuckooFilter(len(changes))
    keys = changes["high"].to_numpy(np.int64).view(np.uint64)
    kept.remove(keys[~changes["repeated"].to_numpy(bool)])
    kept.add(keys[changes["repeated"].to_numpy(bool)])
    return pd.DataFrame({"shard": [shard], "tables": [kept.to_bytes()]})


def _probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the lines that their shard's filter holds; each shard's filter comes before its lines."""
    shard, kept = None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)] if len(shards) else []
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            if shards[start] != shard:
                shard, kept = shards[start], None
            for tables in part.column("tables").drop_null()[:1].to_pylist():
                kept = CuckooFilter.from_bytes(tables)
            if kept is not None:
                hit = kept.holds(part.column("high").fill_null(0).to_numpy().view(np.uint64))
                lines = part.filter(pa.array(hit & part.column("tables").is_null().to_numpy(zero_copy_only=False)))
                yield lines.select(["doc_id", "line_no", "high", "low"])


@dataclass(frozen=True)
class LineIndex:
    """Which long lines a set of documents holds, kept up to date as documents come and go.

    ``lines`` has every long line's document and key; ``references`` counts,
    exactly, the documents that hold a key and names the last of them;
    ``filters`` has one cuckoo filter per shard of keys, holding the keys found
    in at least ``min_docs`` documents. A lookup sends lines past their
    shard's filter first, so that only lines which are probably repeated meet
    the large reference table, which then decides.

    Adding and then deleting the same documents gives the same answers as
    before. Documents with a null id take part in no count and keep all lines.
    """

    lines: DataFrame
    references: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
        lines = written(_lines(docs, min_chars), "lines")
        references = written(_counted(lines), "line-references")
        shards = 1 + references.where(F.col("n_docs") >= min_docs).count() // KEYS_PER_SHARD
        index = cls(lines, references, docs.sparkSession.createDataFrame([], "shard int, tables array<binary>"), shards, min_chars, min_docs)
        changes = references.where(F.col("n_docs") >= min_docs).select("high", F.lit(True).alias("repeated"))
        return replace(index, filters=index._filters(changes))

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with further documents, whose ids are new."""
        new = written(_lines(docs, self.min_chars), "lines")
        return self._changed(written(self.lines.unionByName(new), "lines"), new)

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents named in column ``doc_id``."""
        ids = ids.select("doc_id").distinct()
        return self._changed(written(self.lines.join(ids, "doc_id", "left_anti"), "lines"), self.lines.join(ids, "doc_id", "left_semi"))

    def _changed(self, lines: DataFrame, touched: DataFrame) -> LineIndex:
        keys = touched.select("high", "low").distinct()
        counted = written(_counted(lines.join(keys, ["high", "low"], "left_semi")), "line-references")
        references = written(self.references.join(keys, ["high", "low"], "left_anti").unionByName(counted), "line-references")
        often = lambda table, name: table.select("high", "low", (F.col("n_docs") >= self.min_docs).alias(name))
        changes = (
            keys.join(often(self.references, "was"), ["high", "low"], "left").join(often(references, "repeated"), ["high", "low"], "left")
            .select("high", F.coalesce("was", F.lit(False)).alias("was"), F.coalesce("repeated", F.lit(False)).alias("repeated"))
            .where("was <> repeated").drop("was")
        )
        return replace(self, lines=lines, references=references, filters=self._filters(changes))

    def _shard(self) -> F.Column:
        return F.pmod(F.hash("high"), F.lit(self.shards)).alias("shard")

    def _filters(self, changes: DataFrame) -> DataFrame:
        old, new = self.filters.groupBy("shard"), changes.select(self._shard(), "high", "repeated").groupBy("shard")
        return written(old.cogroup(new).applyInPandas(_updated, "shard int, tables array<binary>"), "line-filters")

    def repeated_lines(self) -> DataFrame:
        """``doc_id, line_no`` of every repeated line outside the last document that holds it."""
        empty = lambda kind, name: F.lit(None).cast(kind).alias(name)
        filters = self.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "tables",
                                      empty("long", "doc_id"), empty("int", "line_no"), empty("long", "high"), empty("long", "low"))
        lines = self.lines.select(self._shard(), F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"), empty("array<binary>", "tables"),
                                  "doc_id", "line_no", "high", "low")
        probable = (
            filters.union(lines).repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("tables").isNull())
            .mapInArrow(_probed, "doc_id long, line_no int, high long, low long")
        )
        known = self.references.where(F.col("n_docs") >= self.min_docs)
        return probable.join(known, ["high", "low"]).where("doc_id <> last_doc").select("doc_id", "line_no")

    def without_repeats(self, docs: DataFrame) -> DataFrame:
        """Indexed documents without their repeated lines: all columns of ``docs``, with ``text`` cut, ``n_lines`` and ``n_dropped``."""
        drops = self.repeated_lines().groupBy("doc_id").agg(F.collect_set("line_no").alias("_drops")).withColumnRenamed("doc_id", "_id")
        text = F.coalesce("text", F.lit(""))
        rest = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, n: ~F.array_contains("_drops", n)), "\n")
        return (
            docs.drop("n_lines", "n_dropped").join(drops, docs["doc_id"] == F.col("_id"), "left")
            .withColumn("n_lines", (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("_drops"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_drops").isNull(), F.col("text")).otherwise(rest))
            .drop("_drops", "_id")
        )


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_keyed(min_chars), _LINES)


def _counted(lines: DataFrame) -> DataFrame:
    return lines.groupBy("high", "low").agg(F.sum(F.col("first").cast("long")).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that at least ``min_docs`` documents share, but from the last one.

    Lines are compared without blanks at their ends and with A-Z lower-cased;
    all others stay in place. A null or empty text is one empty line. Documents
    with a null id, and shorter lines, are left alone. Rows of one id count as
    several documents.
    """
    return LineIndex.build(docs, min_chars, min_docs).without_repeats(docs)
