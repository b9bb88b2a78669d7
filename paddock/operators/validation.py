"""Rules a feed line must pass before a load may use it.

Racecard lines need a race id, a course name and a usable post time. Runner
lines need a race id, a horse name, a usable cloth number, and a race that is
either stored or carried by a racecard line that passes its own rules.

Rules are evaluated per line as array expressions (no shuffle). Only the
unknown-race rule needs other tables. It first finds the unknown ids among the
distinct race ids of the lines, which are far fewer than the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import sent_whole
from paddock.operators.staging import POSITION, valid_racecards
from paddock.session import written

RACECARD_RULES = ("missing_race_id", "missing_course_name", "bad_post_time")
RUNNER_RULES = ("missing_race_id", "missing_horse_name", "bad_cloth_number", "unknown_race")

REJECTION_COLUMNS = ("feed_table", *POSITION, "rule")


def _rules(*checks: tuple[str, object]) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def known_race_ids(staged_cards: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct race ids that are stored or carried by a racecard line that breaks no rule."""
    carried = valid_racecards(staged_cards).select("race_id")
    return races.select("race_id").unionByName(carried).distinct()


def unknown_race_ids(staged_runners: DataFrame, known_races: DataFrame) -> DataFrame:
    """The distinct race ids of runner lines that are not among ``known_races``.

    They are written to the shared folder and counted before they are joined:
    unless they are very many, they go to every task and the lines stay where they are.
    """
    named = staged_runners.select("race_id").where(F.col("race_id").isNotNull()).distinct()
    return sent_whole(written(named.join(known_races.select("race_id"), "race_id", "left_anti"), "unknown-races"))


def checked_racecards(staged_cards: DataFrame) -> DataFrame:
    """Staged racecard lines with ``rules``, the racecard rules each breaks (empty if valid)."""
    rules = _rules(
        ("missing_race_id", F.col("race_id").isNull()),
        ("missing_course_name", F.col("course_name").isNull()),
        ("bad_post_time", F.col("post_time_ts").isNull()),
    )
    return staged_cards.withColumn("rules", rules)


def checked_fields(staged_runners: DataFrame, *more: tuple[str, F.Column]) -> DataFrame:
    """Staged runner lines with ``rules``, the runner rules each breaks by its own fields, and those in ``more``."""
    return staged_runners.withColumn("rules", _rules(
        ("missing_race_id", F.col("race_id").isNull()),
        ("missing_horse_name", F.col("horse_name").isNull()),
        ("bad_cloth_number", F.col("cloth_int").isNull()),
        *more,
    ))


def checked_runners(staged_runners: DataFrame, known_races: DataFrame) -> DataFrame:
    """Staged runner lines with ``rules``, the runner rules each breaks (empty if valid).

    The unknown-race rule is a left join against the distinct unknown race ids
    (at most one match per line, so the runner side is never multiplied).
    """
    unknown = unknown_race_ids(staged_runners, known_races).withColumn("_unknown", F.lit(True))
    return checked_fields(staged_runners.join(unknown, "race_id", "left"), ("unknown_race", F.col("_unknown").isNotNull())).drop("_unknown")


def rejected_lines(checked: DataFrame, feed_table: str) -> DataFrame:
    """feed_table, feed, file_day, seq, rules: one row per line copy that breaks a rule."""
    return checked.where(F.size("rules") > 0).select(F.lit(feed_table).alias("feed_table"), *POSITION, "rules")


def passing(checked: DataFrame) -> DataFrame:
    """Lines that break no rule, without the rules column."""
    return checked.where(F.size("rules") == 0).drop("rules")


def rejections(staged_cards: DataFrame, staged_runners: DataFrame, races: DataFrame) -> DataFrame:
    """Every (feed line, broken rule), repeated lines counted each time they occur."""
    known = known_race_ids(staged_cards, races)
    lines = rejected_lines(checked_racecards(staged_cards), "racecard_feed").unionByName(
        rejected_lines(checked_runners(staged_runners, known), "runner_feed"))
    return lines.select("feed_table", *POSITION, F.explode("rules").alias("rule"))


def broken_rules(quarantined: DataFrame) -> DataFrame:
    """feed_table, feed, file_day, seq, rule: one row per broken rule of a quarantined feed position."""
    return quarantined.select("feed_table", *POSITION, F.explode("rules").alias("rule")).distinct()


def quarantine_summary(staged_cards: DataFrame, staged_runners: DataFrame, races: DataFrame) -> DataFrame:
    """feed_table, feed, rule, rows: rejected lines per rule, repeats counted."""
    return (
        rejections(staged_cards, staged_runners, races)
        .groupBy("feed_table", "feed", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphan_feed_runners(staged_cards: DataFrame, staged_runners: DataFrame, races: DataFrame) -> DataFrame:
    """Runner lines (repeats kept) whose race id is neither stored nor on a usable racecard line."""
    known = known_race_ids(staged_cards, races)
    return (
        staged_runners.where(F.col("race_id").isNotNull())
        .join(known, "race_id", "left_anti")
        .select(*POSITION, "race_id")
    )
