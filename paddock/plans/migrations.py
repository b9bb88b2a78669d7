"""One-off rewrites of stored tables.

Older loads stored a missing starting price as the text ``nan`` or ``None``
(what a pandas frame prints for a missing value). The migration turns exactly
those two texts into null and leaves every other value, including ``NaN``,
``' nan'`` and decimal texts such as ``2.50``, as written. The rewritten table
replaces the old one in a single step, and running the migration
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.warehouse import Warehouse

# Texts that earlier loads stored for a missing starting price, exact case and spacing.
STORED_MISSING_PRICE_TEXTS = ("nan", "None")


def null_missing_prices(runners: DataFrame) -> DataFrame:
    """Runners with starting_price null where it is one of the stored missing-price texts."""
    price = F.col("starting_price")
    return runners.withColumn(
        "starting_price", F.when(price.isin(*STORED_MISSING_PRICE_TEXTS), F.lit(None).cast("string")).otherwise(price)
    )


def migrate_missing_price_markers(wh: Warehouse) -> DataFrame:
    """Replace the warehouse's runners table by its migrated copy; returns the new table."""
    wh.replace("runners", null_missing_prices(wh.table("runners")))
    return wh.table("runners")


MIGRATE_MISSING_PRICE_MARKERS_SQL = f"""
SELECT runner_id, race_id, horse_id, cloth_number,
       CASE WHEN starting_price IN ({", ".join(f"'{t}'" for t in STORED_MISSING_PRICE_TEXTS)}) THEN NULL
            ELSE starting_price END AS starting_price
FROM runners
"""
