"""Laying out stored tables so lookups and joins read little.

Parquet has no indexes; the layout does their work:

* runners are bucketed by race_id and sorted by horse_id inside each bucket.
  A lookup or join on race_id reads one bucket per race (and a join with
  another table bucketed the same way needs no shuffle); inside a bucket
  file, row-group min/max statistics and a Bloom filter on horse_id let a
  horse lookup skip the files and row groups without that horse.
* races are range-partitioned and sorted by post_time, so each file covers
  one stretch of time and a time-range filter skips whole files and row
  groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BUCKET_BYTES = 256 * 1024 * 1024


def buckets_for(size: int) -> int:
    """Buckets for a table of ``size`` bytes: a power of two, so that tables of different sizes still join bucket by bucket."""
    return max(8, 1 << math.ceil(math.log2(max(1, size / BUCKET_BYTES))))


def write_runners_by_race(runners: DataFrame, table: str, buckets: int) -> None:
    """Save runners as ``table``, bucketed by race_id and sorted by horse_id within buckets."""
    (runners.repartition(buckets, "race_id")
     .write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, "race_id").sortBy("horse_id")
     .option("parquet.bloom.filter.enabled#horse_id", "true")
     .saveAsTable(table))


def write_races_by_time(races: DataFrame, table: str, files: int) -> None:
    """Save races as ``table``, one post_time range per file, sorted by post_time."""
    (races.repartitionByRange(files, "post_time").sortWithinPartitions("post_time")
     .write.mode("errorifexists").format("parquet").saveAsTable(table))


def layout_summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """table_name, organized_by, files, rows for laid-out tables (``tables``: qualified name -> layout)."""
    rows = []
    for name, organized_by in tables.items():
        rows.append((name, organized_by, len(spark.table(name).inputFiles())))
    summary = spark.createDataFrame(rows, "table_name string, organized_by string, files int")
    counts = None
    for name in tables:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return summary.join(counts, "table_name")
