"""Betting odds as numbers that compare exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.conform import feed_rank

_EXACT = "decimal(38,18)"


def odds(price: Column) -> Column:
    """The odds that a price text gives, as a fraction of the stake, or null if it gives none.

    ``a/b`` in whole numbers is a / b, ``EVS`` is 1 and a decimal price of at
    least 1 is that number less the stake. The result is a decimal, so that
    ``4/2``, ``2/1`` and ``3.0`` are equal; whole numbers may have 18 digits.
    """
    part = lambda k: F.split_part(price, F.lit("/"), F.lit(k)).try_cast("decimal(18,0)")
    number = price.try_cast(_EXACT)
    return (
        F.when(price.rlike(r"^[0-9]+/[0-9]+\z"), F.try_divide(part(1), part(2)).cast(_EXACT))
        .when(price == "EVS", F.lit(1).cast(_EXACT))
        .when(price.rlike(r"^[0-9]+(\.[0-9]+)?\z") & (number >= 1), (number - 1).cast(_EXACT))
    )


def delivery_order(*values: str) -> Column:
    """A sortable struct: by day of delivery, source1 before source2 on one day, then by line; ``values`` come along."""
    return F.struct(F.col("file_day"), feed_rank().alias("rank"), F.col("seq"), *values)


def odds_sql(price: str) -> str:
    """The same odds as an expression of plain SQL."""
    return f"""CASE WHEN regexp_full_match({price}, '[0-9]+/[0-9]+') THEN
        CASE WHEN CAST(split_part({price}, '/', 2) AS BIGINT) > 0
             THEN CAST(split_part({price}, '/', 1) AS DOUBLE) / CAST(split_part({price}, '/', 2) AS DOUBLE) END
    WHEN {price} = 'EVS' THEN 1.0
    WHEN regexp_full_match({price}, '[0-9]+([.][0-9]+)?') AND TRY_CAST({price} AS DECIMAL(38,10)) >= 1
        THEN CAST(TRY_CAST({price} AS DECIMAL(38,10)) - 1 AS DOUBLE) END"""
