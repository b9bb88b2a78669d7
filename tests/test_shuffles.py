"""Steps over all feed lines or runners that must not move, sort or add them up more than needed."""

import datetime as dt
import re

from pyspark.sql import functions as F

from paddock.operators.dedup import first_unstored
from paddock.operators.keys import looked_up, resolve_ids
from paddock.operators.staging import stage_racecards, stage_runners
from paddock.operators.validation import checked_fields, checked_runners
from paddock.plans.delivery_reports import line_outcomes
from paddock.plans.form_reports import runner_form_guide


def test_runner_lines_are_not_shuffled_to_find_unknown_races(spark):
    lines = spark.range(1000).select(
        F.concat(F.lit("R"), F.col("id") % 100).alias("race_id"), F.lit("Horse").alias("horse_name"), F.lit(1).alias("cloth_int"))
    known = spark.range(99).select(F.concat(F.lit("R"), F.col("id")).alias("race_id"))
    checked = checked_runners(lines, known)
    assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    broken = checked.where(F.size("rules") > 0).select("race_id", "rules").distinct().collect()
    assert [(r.race_id, r.rules) for r in broken] == [("R99", ["unknown_race"])]


def test_new_runners_are_found_and_ordered_by_one_shuffle_of_their_lines(spark):
    lines = spark.createDataFrame(
        [("source1", 1, "R2", 1, "Late"), ("source1", 2, "R1", 3, "First"), ("source2", 1, "R1", 3, "Second"), ("source1", 3, "R1", 1, "Held")],
        "feed string, seq long, race_id string, cloth_number int, horse_name string").withColumn("file_day", F.lit("2025-01-01").cast("date"))
    stored = spark.createDataFrame([("R1", 1), ("R1", 2)], "race_id string, cloth_number int")
    fresh = first_unstored(lines, stored, ["race_id", "cloth_number"], ["horse_name"])
    in_order = fresh.sortWithinPartitions("race_id", "cloth_number")
    assert in_order._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in in_order.collect()] == [("R1", 3, "First"), ("R2", 1, "Late")]


def test_recent_runs_are_a_running_total(spark):
    runners = spark.createDataFrame([(i, f"R{i}", 1, 1, price) for i, price in ((1, "3/1"), (2, "EVS"), (3, None), (4, "EVS"))],
                                    "runner_id long, race_id string, horse_id long, cloth_number int, starting_price string")
    races = spark.createDataFrame(
        [("R1", "2025-01-01 12:00:00", 1), ("R2", "2025-01-02 12:00:00", 1), ("R3", "2025-04-01 12:00:00", 1), ("R4", "2025-07-01 12:00:00", 2)],
        "race_id string, post_time string, course_id long").withColumn("post_time", F.col("post_time").cast("timestamp_ntz"))
    guide = runner_form_guide(runners, races)
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", guide._jdf.queryExecution().executedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
    assert {tuple(r) for r in guide.collect()} == {(1, 0, 0, None), (2, 1, 1, 0.25), (3, 2, 2, 0.375), (4, 0, 0, None)}


def test_many_rows_of_one_name_are_not_sorted_to_find_its_id(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 100 > 0, F.lit("Common")).otherwise(F.lit("Unknown")).alias("horse_name"))
    horses = spark.createDataFrame([(7, "Common"), (8, "Other")], "horse_id long, horse_name string")
    found = resolve_ids(rows, looked_up(horses), "horse_name", "horse_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert {tuple(r) for r in found.groupBy("horse_name", "horse_id").count().collect()} == {("Common", 7, 990), ("Unknown", None, 10)}


def test_outcomes_of_lines_are_told_without_a_join_with_the_stored_keys(spark):
    lines = spark.createDataFrame(
        [("source2", "R1", 1), ("source1", "R1", 1), ("source1", "R1", 1), ("source1", "R2", 1), ("source2", None, 1)],
        "feed string, race_id string, cloth_int int").withColumn("file_day", F.lit("2025-01-01").cast("date")).withColumn("horse_name", F.lit("Horse"))
    checked = checked_fields(lines).withColumnRenamed("cloth_int", "cloth_number")
    stored = spark.createDataFrame([("R2", 1), ("R2", 1), ("R3", 1)], "race_id string, cloth_number int")
    told = line_outcomes(checked, stored, ["race_id", "cloth_number"], "runner_feed")
    assert "Join" not in told._jdf.queryExecution().executedPlan().toString()
    assert {(r.feed, r.outcome, r.lines) for r in told.collect()} == {
        ("source1", "added", 1), ("source1", "superseded", 1), ("source1", "already_stored", 1), ("source2", "superseded", 1), ("source2", "rejected", 1)}


def test_lines_stay_where_they_are_for_more_unknown_races_than_spark_sends_by_itself(spark):
    lines = spark.range(1000).select(
        F.concat(F.lit("R"), F.col("id") % 100).alias("race_id"), F.lit("Horse").alias("horse_name"), F.lit(1).alias("cloth_int"))
    known = spark.range(50).select(F.concat(F.lit("R"), F.col("id")).alias("race_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = checked_runners(lines, known)
        assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert checked.where(F.size("rules") > 0).count() == 500


def _lines(spark, races):
    """Made-up lines of some races with ten runners each, as staged."""
    day = F.lit("2025-01-01").cast("date").alias("file_day")
    race = lambda number: F.format_string("R%03d", number).alias("race_id")
    cards = spark.range(*races).select(F.lit("source1").alias("feed"), day, F.col("id").alias("seq"), race(F.col("id")),
                                       F.lit("2025-01-02 12:00:00").alias("post_time"), F.lit("Ascot").alias("course_name"))
    runners = spark.range(races[0] * 10, races[1] * 10).select(
        F.lit("source1").alias("feed"), day, F.col("id").alias("seq"), race((F.col("id") / 10).cast("long")), F.format_string("Horse %d", F.col("id") % 37).alias("horse_name"),
        (F.col("id") % 10 + 1).cast("string").alias("cloth_number"), F.lit("2/1").alias("starting_price"))
    return stage_racecards(cards), stage_runners(runners)
