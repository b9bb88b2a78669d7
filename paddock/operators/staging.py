"""Typing raw feed lines.

Feed tables carry every field as text. Staging turns missing-value markers
into nulls (for the feeds that use them), parses post times and cloth
numbers, and keeps the line's position (feed, file_day, seq) so that later
steps can apply "first row in file order" rules. Extra fields such as
``going``, ``jockey`` and ``comment`` are dropped here unless a caller asks for
them, so Parquet scans never read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.conform import cloth_int, present, wall_clock

POSITION = ("feed", "file_day", "seq")


def stage_racecards(feed: DataFrame, *extra: str) -> DataFrame:
    """feed, file_day, seq, race_id, post_time_ts, course_name and the fields in ``extra``; one row per feed line."""
    post_time = present(F.col("post_time"))
    return feed.select(
        *POSITION,
        present(F.col("race_id")).alias("race_id"),
        wall_clock(post_time).alias("post_time_ts"),
        present(F.col("course_name")).alias("course_name"),
        *extra,
    )


def stage_runners(feed: DataFrame, *extra: str) -> DataFrame:
    """feed, file_day, seq, race_id, horse_name, cloth_int, starting_price and the fields in ``extra``; one row per feed line."""
    return feed.select(
        *POSITION,
        present(F.col("race_id")).alias("race_id"),
        present(F.col("horse_name")).alias("horse_name"),
        cloth_int(present(F.col("cloth_number"))).alias("cloth_int"),
        present(F.col("starting_price")).alias("starting_price"),
        *extra,
    )


def valid_racecards(staged: DataFrame) -> DataFrame:
    """Staged racecard lines that break no racecard rule."""
    return staged.where(
        F.col("race_id").isNotNull() & F.col("course_name").isNotNull() & F.col("post_time_ts").isNotNull()
    )


def well_formed_runners(staged: DataFrame) -> DataFrame:
    """Staged runner lines with a race id, a horse name and a usable cloth number."""
    return staged.where(
        F.col("race_id").isNotNull() & F.col("horse_name").isNotNull() & F.col("cloth_int").isNotNull()
    )
