"""Keeping the first row per key in file order.

A load that inserts row by row keeps, for each key, the first row it meets.
Set-based, that is a grouped minimum over the row's file position. It is an
aggregate rather than a window, so Spark combines map-side before the
shuffle: a key that is repeated a million times in one partition leaves that
partition as one row, and a hot key cannot pile all its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.conform import feed_rank, file_order


def first_in_file_order(rows: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its first row in file order.

    ``rows`` must carry feed, file_day and seq. Ties are copies of one line,
    so including the values in the compared struct only makes the pick
    deterministic.
    """
    key = list(key)
    values = list(values)
    best = F.min(F.struct(file_order().alias("pos"), *[F.col(v) for v in values])).alias("best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"best.{v}").alias(v) for v in values])


def first_unstored(rows: DataFrame, stored: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """:func:`first_in_file_order` for keys that ``stored`` lacks, range-partitioned by ``key``.

    The stored keys travel with the rows, as if they came before all lines, so
    the rows are shuffled once for finding the first line, for leaving out
    stored keys and for bringing the keys in order.
    """
    key = list(key)
    values = list(values)
    lines = rows.select(*key, F.struct(feed_rank().alias("_rank"), F.col("file_day").alias("_day"), F.col("seq").alias("_seq"), *values).alias("line"))
    held = stored.select(*key, F.lit(None).cast(lines.schema["line"].dataType).alias("line"))
    ranges = lines.unionByName(held).repartitionByRange(*key)
    first = ranges.groupBy(*key).agg(F.min("line").alias("best"), F.bool_or(F.col("line").isNull()).alias("held")).where("not held")
    return first.select(*key, *[F.col(f"best.{v}").alias(v) for v in values])
