"""Integrity checks over the stored tables.

Parquet tables do not enforce NOT NULL, keys or references, so these checks
recompute them as queries. Each returns one row per rule with a count of
violations (0 when clean), so a job can assert on it without collecting the
offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that must hold a value, per stored table.
REQUIRED_COLUMNS = {
    "courses": ("course_id", "course_name"),
    "horses": ("horse_id", "horse_name"),
    "races": ("race_id", "post_time", "course_id"),
    "runners": ("runner_id", "race_id", "horse_id", "cloth_number"),
}

# Primary and unique keys, per stored table.
UNIQUE_KEYS = (
    ("courses", ("course_id",)),
    ("courses", ("course_name",)),
    ("horses", ("horse_id",)),
    ("horses", ("horse_name",)),
    ("races", ("race_id",)),
    ("runners", ("runner_id",)),
    ("runners", ("race_id", "cloth_number")),
)

# References: (constraint name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("races_course_id_fkey", "races", "course_id", "courses", "course_id"),
    ("runners_race_id_fkey", "runners", "race_id", "races", "race_id"),
    ("runners_horse_id_fkey", "runners", "horse_id", "horses", "horse_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, nulls: one scan per table counts every required column."""
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in columns
        ])
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.inline(pairs))
        )
    return _union(parts)


def audit_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """key_name, violations: key values (nulls excluded) held by more than one row."""
    parts = []
    for table, key in UNIQUE_KEYS:
        name = f"{table}.{','.join(key)}"
        rows = tables[table].select(*key).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        repeated = rows.groupBy(*key).count().where(F.col("count") > 1)
        parts.append(repeated.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("key_name"), "violations"))
    return _union(parts)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """constraint_name, violations: child rows whose non-null reference has no parent."""
    parts = []
    for name, child, child_col, parent, parent_col in FOREIGN_KEYS:
        keys = tables[child].select(F.col(child_col).alias("k")).where(F.col("k").isNotNull())
        parents = tables[parent].select(F.col(parent_col).alias("k"))
        orphans = keys.join(parents, "k", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("constraint_name"), "violations"))
    return _union(parts)


AUDIT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) FILTER (WHERE {column} IS NULL) AS nulls FROM {table}"
    for table, columns in REQUIRED_COLUMNS.items() for column in columns
)

AUDIT_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{table}.{','.join(key)}' AS key_name, "
    f"(SELECT COUNT(*) FROM (SELECT {', '.join(key)} FROM {table} "
    f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in key)} GROUP BY {', '.join(key)} HAVING COUNT(*) > 1)) AS violations"
    for table, key in UNIQUE_KEYS
)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS constraint_name, (SELECT COUNT(*) FROM {child} c WHERE c.{cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pc} = c.{cc})) AS violations"
    for name, child, cc, parent, pc in FOREIGN_KEYS
)
