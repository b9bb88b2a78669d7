"""Reports on horses' form and the market: rest between races, price ranks, price moves and odd race times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.odds import delivery_order, odds, odds_sql
from paddock.operators.validation import checked_runners, known_race_ids, passing
from paddock.plans.feed_reports import staged_sql


def horse_rest_days(runners: DataFrame, races: DataFrame) -> DataFrame:
    """Each horse's races in order, with the one before and the calendar days since.

    One horse id may hold a large share of all runners, so a horse's races are
    never ordered in one place. They are ordered within each day, and what a
    day leaves behind (its number of races and last start) is carried over to
    the later ones, one row a day.
    """
    runs = (
        runners.select("horse_id", "race_id").distinct()
        .join(races.select("race_id", "post_time"), "race_id")
        .withColumn("day", F.to_date("post_time"))
    )
    starts = runs.groupBy("horse_id", "day", "post_time").agg(F.count("*").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    today = earlier.partitionBy("horse_id", "day").orderBy("post_time")
    before = earlier.partitionBy("horse_id").orderBy("day")
    starts = starts.select("horse_id", "day", "post_time", F.sum("n").over(today).alias("n_today"), F.max("post_time").over(today).alias("last_today"))
    days = runs.groupBy("horse_id", "day").agg(F.count("*").alias("n"), F.max("post_time").alias("last"))
    days = days.select("horse_id", "day", F.sum("n").over(before).alias("n_before"), F.max("last").over(before).alias("last_before"))
    zero = F.lit(0).cast("long")
    return (
        runs.join(starts, ["horse_id", "day", "post_time"]).join(days, ["horse_id", "day"])
        .withColumn("previous_post_time", F.coalesce("last_today", "last_before"))
        .select(
            "horse_id", "race_id", "post_time", (1 + F.coalesce("n_today", zero) + F.coalesce("n_before", zero)).alias("run_number"),
            "previous_post_time", F.datediff("day", F.to_date("previous_post_time")).alias("rest_days"))
    )


HORSE_REST_DAYS_SQL = """
WITH runs AS (SELECT DISTINCT u.horse_id, u.race_id, r.post_time FROM runners u JOIN races r ON r.race_id = u.race_id),
told AS (SELECT a.horse_id, a.race_id, a.post_time, 1 + COUNT(b.race_id) AS run_number, MAX(b.post_time) AS previous_post_time
         FROM runs a LEFT JOIN runs b ON b.horse_id = a.horse_id AND b.post_time < a.post_time GROUP BY ALL)
SELECT *, CAST(date_diff('day', CAST(previous_post_time AS DATE), CAST(post_time AS DATE)) AS INTEGER) AS rest_days FROM told
"""


def runner_starting_price_ranks(runners: DataFrame, races: DataFrame) -> DataFrame:
    """Every runner's rank in its race by odds, the favourite first; those without usable odds share the last rank."""
    priced = runners.join(races.select("race_id").distinct(), "race_id", "left_semi").withColumn("exact", odds(F.col("starting_price")))
    place = F.rank().over(Window.partitionBy("race_id").orderBy(F.asc_nulls_last("exact")))
    return priced.select("runner_id", "race_id", F.col("exact").cast("double").alias("odds"), place.alias("price_rank"))


RUNNER_STARTING_PRICE_RANKS_SQL = f"""
WITH priced AS (SELECT runner_id, race_id, {odds_sql('starting_price')} AS odds FROM runners WHERE race_id IN (SELECT race_id FROM races))
SELECT runner_id, race_id, odds, CAST(rank() OVER (PARTITION BY race_id ORDER BY odds NULLS LAST) AS INTEGER) AS price_rank FROM priced
"""


def runner_price_moves(staged_cards: DataFrame, staged_runners: DataFrame, races: DataFrame) -> DataFrame:
    """Opening, latest, shortest and longest odds of every runner over all deliveries of its price.

    Lines without usable odds are passed over. First and last are minima and
    maxima over the order of delivery, so tasks combine their lines before
    anything is shuffled.
    """
    valid = passing(checked_runners(staged_runners, known_race_ids(staged_cards, races)))
    priced = valid.withColumn("odds", odds(F.col("starting_price"))).where("odds is not null")
    ends = priced.groupBy("race_id", F.col("cloth_int").alias("cloth_number"), "horse_name").agg(
        F.min(delivery_order("odds"))["odds"].alias("opening_odds"), F.max(delivery_order("odds"))["odds"].alias("latest_odds"),
        F.min("odds").alias("shortest_odds"), F.max("odds").alias("longest_odds"))
    return ends.select("race_id", "cloth_number", "horse_name",
                       *[F.col(c).cast("double").alias(c) for c in ("opening_odds", "latest_odds", "shortest_odds", "longest_odds")])


RUNNER_PRICE_MOVES_SQL = f"""
WITH {staged_sql()},
known AS (SELECT race_id FROM races UNION SELECT race_id FROM valid_cards),
priced AS (SELECT *, {odds_sql('starting_price')} AS odds FROM good_runs WHERE race_id IN (SELECT race_id FROM known))
SELECT race_id, cloth_int AS cloth_number, horse_name,
       arg_min(odds, (file_day, rnk, seq)) AS opening_odds, arg_max(odds, (file_day, rnk, seq)) AS latest_odds,
       MIN(odds) AS shortest_odds, MAX(odds) AS longest_odds
FROM priced WHERE odds IS NOT NULL GROUP BY race_id, cloth_int, horse_name
"""


def suspect_race_times(races: DataFrame, courses: DataFrame, rare: float = 0.01) -> DataFrame:
    """Races at an hour of the day that has under ``rare`` of all races, and races that share course and start."""
    told = races.withColumn("hour", F.hour("post_time"))
    hours = told.groupBy("hour").agg(F.count("*").alias("races_count"))
    all_hours = Window.partitionBy(F.lit(1))  # one row per hour of the day
    quiet = hours.withColumn("total", F.sum("races_count").over(all_hours)).where(F.col("races_count") < rare * F.col("total")).drop("total")
    same = told.groupBy("course_id", "post_time").agg(F.count("*").alias("races_count")).where("races_count > 1")
    found = told.join(quiet, "hour").withColumn("reason", F.lit("rare_hour")).unionByName(
        told.join(same, ["course_id", "post_time"]).withColumn("reason", F.lit("same_start")))
    return found.join(courses, "course_id", "left").select("race_id", "reason", "post_time", "course_name", "races_count")


SUSPECT_RACE_TIMES_SQL = """
WITH told AS (
    SELECT r.*, c.course_name, COUNT(*) OVER (PARTITION BY hour(r.post_time)) AS in_hour, COUNT(*) OVER () AS total,
           COUNT(*) OVER (PARTITION BY r.course_id, r.post_time) AS together
    FROM races r LEFT JOIN courses c ON c.course_id = r.course_id)
SELECT race_id, 'rare_hour' AS reason, post_time, course_name, in_hour AS races_count FROM told WHERE in_hour < 0.01 * total
UNION ALL SELECT race_id, 'same_start', post_time, course_name, together FROM told WHERE together > 1
"""


def horse_head_to_heads(runners: DataFrame, races: DataFrame) -> DataFrame:
    """Pairs of horses that met in more than one race, and how often the market preferred which.

    Pairs are formed within a race only, so their number follows the number of
    races and the size of a field.
    """
    entries = runners.groupBy("race_id", "horse_id").agg(F.min(odds(F.col("starting_price"))).alias("odds"))
    left = entries.select("race_id", F.col("horse_id").alias("horse_a"), F.col("odds").alias("odds_a")).join(races.select("race_id", "post_time"), "race_id")
    right = entries.select("race_id", F.col("horse_id").alias("horse_b"), F.col("odds").alias("odds_b"))
    return (
        left.join(right, "race_id").where("horse_a < horse_b").groupBy("horse_a", "horse_b")
        .agg(F.count("*").alias("meetings"), F.count_if(F.col("odds_a") < F.col("odds_b")).alias("a_preferred"),
             F.count_if(F.col("odds_b") < F.col("odds_a")).alias("b_preferred"), F.max("post_time").alias("last_meeting"))
        .where("meetings > 1")
    )


HORSE_HEAD_TO_HEADS_SQL = f"""
WITH priced AS (SELECT r.race_id, r.post_time, u.horse_id, {odds_sql('u.starting_price')} AS odds FROM runners u JOIN races r ON r.race_id = u.race_id),
met AS (
    SELECT a.horse_id AS horse_a, b.horse_id AS horse_b, a.race_id, a.post_time, MIN(a.odds) AS odds_a, MIN(b.odds) AS odds_b
    FROM priced a JOIN priced b ON b.race_id = a.race_id AND a.horse_id < b.horse_id GROUP BY ALL)
SELECT horse_a, horse_b, COUNT(*) AS meetings, COUNT(*) FILTER (odds_a < odds_b) AS a_preferred,
       COUNT(*) FILTER (odds_b < odds_a) AS b_preferred, MAX(post_time) AS last_meeting
FROM met GROUP BY horse_a, horse_b HAVING COUNT(*) > 1
"""


def runner_form_guide(runners: DataFrame, races: DataFrame, recent_days: int = 90) -> DataFrame:
    """Every runner's form before its race: earlier runs on the course, recent runs and their mean chance by the odds.

    One horse id may hold a large share of all runners, so its races at one
    time are added up before they are put in order: what is ordered in one
    place grows with the calendar, not with the number of runners. Recent runs
    are a running total in which every start counts until ``recent_days`` have
    passed, so no start is added up again for each later one. Chances are
    totalled as decimals, which leave no rest when they are taken off again.
    """
    chance = 1 / (1 + odds(F.col("starting_price")).cast("double"))
    runs = (
        runners.withColumn("chance", chance).groupBy("horse_id", "race_id").agg(F.sum("chance").alias("chances"), F.count("chance").alias("priced"))
        .join(races.select("race_id", "course_id", "post_time"), "race_id")
    )
    on_course = runs.groupBy("horse_id", "course_id", "post_time").agg(F.count("*").alias("n"), F.sum("chances").alias("chances"), F.sum("priced").alias("priced"))
    starts = on_course.groupBy("horse_id", "post_time").agg(F.sum("n").alias("n"), F.sum("chances").alias("chances"), F.sum("priced").alias("priced"))
    starts = starts.repartition("horse_id").withColumn("chances", F.coalesce("chances", F.lit(0)).cast("decimal(38,20)"))
    sums = ("n", "chances", "priced")
    passed = F.col("post_time") + F.expr(f"INTERVAL '{recent_days} 00:00:00' DAY TO SECOND")
    counts = F.struct("post_time", *sums, F.lit(True).alias("start"))
    ends = F.struct(passed.alias("post_time"), *[(-F.col(c)).alias(c) for c in sums], F.lit(False).alias("start"))
    total = lambda column: F.expr(
        f"sum({column}) OVER (PARTITION BY horse_id ORDER BY post_time RANGE BETWEEN "
        "UNBOUNDED PRECEDING AND INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING)")
    starts = starts.select("horse_id", F.inline(F.array(counts, ends))).select("horse_id", "post_time", "start", *[total(c).alias(c) for c in sums]).where("start")
    starts = starts.select("horse_id", "post_time", F.col("n").alias("recent_runs"), F.try_divide(F.col("chances").cast("double"), "priced").alias("recent_chance"))
    earlier = Window.partitionBy("horse_id", "course_id").orderBy("post_time").rowsBetween(Window.unboundedPreceding, -1)
    on_course = on_course.select("horse_id", "course_id", "post_time", F.sum("n").over(earlier).alias("course_runs"))
    zero = F.lit(0).cast("long")
    return (
        runners.select("runner_id", "race_id", "horse_id").join(races.select("race_id", "course_id", "post_time"), "race_id")
        .join(on_course, ["horse_id", "course_id", "post_time"]).join(starts, ["horse_id", "post_time"])
        .select("runner_id", F.coalesce("course_runs", zero).alias("course_runs"), F.coalesce("recent_runs", zero).alias("recent_runs"), "recent_chance")
    )


RUNNER_FORM_GUIDE_SQL = f"""
WITH priced AS (
    SELECT u.runner_id, u.horse_id, r.race_id, r.course_id, r.post_time, 1 / (1 + {odds_sql('u.starting_price')}) AS chance
    FROM runners u JOIN races r ON r.race_id = u.race_id)
SELECT a.runner_id, COUNT(DISTINCT b.race_id) FILTER (b.course_id = a.course_id) AS course_runs,
       COUNT(DISTINCT b.race_id) FILTER (b.post_time >= a.post_time - INTERVAL 2160 HOUR) AS recent_runs,
       AVG(b.chance) FILTER (b.post_time >= a.post_time - INTERVAL 2160 HOUR) AS recent_chance
FROM priced a LEFT JOIN priced b ON b.horse_id = a.horse_id AND b.post_time < a.post_time GROUP BY a.runner_id
"""
