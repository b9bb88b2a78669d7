"""Natural keys, surrogate ids and name resolution.

Courses and horses are identified by exact name text; races by the feed's
race id; runners by (race_id, cloth_number). Stored rows never change, so
new ids always start above the largest stored id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import written

FEW_KEYS = 1_000_000  # some 100 MB in the memory of each executor
_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def distinct_names(rows: DataFrame, name_col: str, as_col: str | None = None) -> DataFrame:
    """Distinct non-null values of a name column."""
    as_col = as_col or name_col
    return rows.select(F.col(name_col).alias(as_col)).where(F.col(as_col).isNotNull()).distinct()


def unseen(candidates: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Candidate rows whose key is not stored yet (insert-if-absent)."""
    key = list(key)
    return candidates.join(stored.select(*key), key, "left_anti")


def max_id(stored: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one aggregate, answered from a single row)."""
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_ids(new_rows: DataFrame, key: Sequence[str], id_col: str, above: int,
               partitions: int | None = None) -> DataFrame:
    """Give each new row (distinct on ``key``) the id ``above`` + its rank by key.

    The rank is computed without a global sort in one task: rows are
    range-partitioned and sorted by key, each row takes its position within
    its partition, and a per-partition offset (one row per partition, so its
    size is bounded by the partition count) is added. The tagged rows are
    written first so that counting and numbering see the same
    partitioning. Because the id is a rank of the key, the same new keys get
    the same ids at any partition count and on every rerun.
    """
    key = list(key)
    ranges = new_rows.repartitionByRange(partitions, *key) if partitions else new_rows.repartitionByRange(*key)
    return number_ranges(ranges, key, id_col, above)


def number_ranges(ranges: DataFrame, key: Sequence[str], id_col: str, above: int) -> DataFrame:
    """:func:`assign_ids` for rows that are range-partitioned by ``key`` already."""
    tagged = written(ranges.sortWithinPartitions(*key).withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_row", _LOCAL_BITS)
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_row").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(above) + F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_part", "_offset", "_row")
    )


def new_dimension_rows(candidate_names: DataFrame, stored: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """id_col, name_col for each distinct candidate name that is not stored, ids above the stored ones."""
    names = unseen(distinct_names(candidate_names, name_col), stored, [name_col])
    return assign_ids(names, [name_col], id_col, max_id(stored, id_col)).select(id_col, name_col)


def sent_whole(keys: DataFrame) -> DataFrame:
    """Written keys for a join with many rows: up to ``FEW_KEYS`` go to every task, so that the rows stay where they are."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def sharing(stored: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The stored rows that have a value of ``column`` in common with ``rows``, which have few such values.

    Those rows are written, so that the whole table is read once and only they
    are moved afterwards. With more than ``FEW_KEYS`` values all stored rows come back.
    """
    values = written(rows.select(column).distinct(), "shared-values")
    if values.count() > FEW_KEYS:
        return stored
    return written(stored.join(F.broadcast(values), column, "left_semi"), "sharing-rows")


def looked_up(dimension: DataFrame) -> DataFrame:
    """A large dimension for a join with many rows, which then needs memory for its own names only.

    A single name may stand on a large share of the rows. They pass by the
    dimension's names one at a time and are never sorted.
    """
    return dimension.hint("shuffle_hash")


def resolve_ids(rows: DataFrame, dimension: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Attach the id of the dimension row with exactly the same name, else null."""
    return rows.join(dimension.select(name_col, id_col), name_col, "left")
