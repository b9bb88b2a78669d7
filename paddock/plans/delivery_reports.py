"""Reports on what a load makes of the delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.conform import feed_rank, present
from paddock.operators.dedup import first_in_file_order
from paddock.operators.staging import stage_racecards, stage_runners, valid_racecards
from paddock.operators.validation import checked_racecards, checked_runners, known_race_ids, passing
from paddock.plans.feed_reports import staged_sql


def line_outcomes(checked: DataFrame, stored: DataFrame, key: list[str], feed_table: str) -> DataFrame:
    """Lines per feed, day and outcome for one feed table.

    Lines are first counted per key and file, which leaves a few rows of each
    key, however often it was delivered. Of the file that holds a key's first
    valid line, one line was added. Stored keys travel with the counts, as if
    they came before all files, so the counts are put in order once.
    """
    rejected = checked.where(F.size("rules") > 0).groupBy("feed", "file_day").agg(F.count("*").alias("lines"))
    files = passing(checked).groupBy("feed", "file_day", *key).agg(F.count("*").alias("lines")).withColumn("held", F.lit(False))
    held = stored.select(*key, F.lit(0).cast("long").alias("lines"), F.lit(True).alias("held"))
    in_order = Window.partitionBy(*key).orderBy(F.desc("held"), feed_rank(), "file_day")
    files = files.unionByName(held, allowMissingColumns=True).select(
        "feed", "file_day", "lines", "held", F.row_number().over(in_order).alias("place"), F.first("held").over(in_order).alias("stored")).where("not held")
    added = F.when(F.col("place") == 1, 1).otherwise(0)
    kept = F.when(F.col("stored"), "already_stored").otherwise("superseded")
    told = files.withColumn("added", added).select("feed", "file_day", F.explode(F.array(
        F.struct(F.lit("added").alias("outcome"), F.col("added").cast("long").alias("lines")),
        F.struct(kept.alias("outcome"), (F.col("lines") - F.col("added")).alias("lines")))).alias("part")).select("feed", "file_day", "part.*")
    told = told.unionByName(rejected.withColumn("outcome", F.lit("rejected"))).where("lines > 0")
    return told.groupBy(F.lit(feed_table).alias("feed_table"), "feed", "file_day", "outcome").agg(F.sum("lines").alias("lines"))


def trace_feed_lines(staged_cards: DataFrame, staged_runners: DataFrame, races: DataFrame, runners: DataFrame) -> DataFrame:
    """What a load makes of every delivered line: added, already_stored, superseded or rejected, per feed and day."""
    checked = checked_runners(staged_runners, known_race_ids(staged_cards, races)).withColumnRenamed("cloth_int", "cloth_number")
    return line_outcomes(checked_racecards(staged_cards), races, ["race_id"], "racecard_feed").unionByName(
        line_outcomes(checked, runners, ["race_id", "cloth_number"], "runner_feed"))


TRACE_FEED_LINES_SQL = f"""
WITH {staged_sql()},
known AS (SELECT race_id FROM races UNION SELECT race_id FROM valid_cards),
card_lines AS (
    SELECT feed, file_day, race_id IN (SELECT race_id FROM races) AS stored,
           row_number() OVER (PARTITION BY race_id ORDER BY rnk, file_day, seq) AS place FROM valid_cards),
run_lines AS (
    SELECT feed, file_day, EXISTS (SELECT 1 FROM runners r WHERE r.race_id = g.race_id AND r.cloth_number = g.cloth_int) AS stored,
           row_number() OVER (PARTITION BY race_id, cloth_int ORDER BY rnk, file_day, seq) AS place
    FROM good_runs g WHERE race_id IN (SELECT race_id FROM known WHERE race_id IS NOT NULL)),
told AS (
    SELECT 'racecard_feed' AS feed_table, * FROM card_lines UNION ALL SELECT 'runner_feed', * FROM run_lines),
outcomes AS (
    SELECT feed_table, feed, file_day,
           CASE WHEN stored THEN 'already_stored' WHEN place = 1 THEN 'added' ELSE 'superseded' END AS outcome, COUNT(*) AS lines
    FROM told GROUP BY ALL),
every AS (
    SELECT 'racecard_feed' AS feed_table, feed, file_day, COUNT(*) AS n FROM cards GROUP BY ALL
    UNION ALL SELECT 'runner_feed', feed, file_day, COUNT(*) FROM runs GROUP BY ALL),
rejected AS (
    SELECT e.feed_table, e.feed, e.file_day, 'rejected' AS outcome, n - COALESCE(SUM(lines), 0) AS lines
    FROM every e LEFT JOIN outcomes o ON o.feed_table = e.feed_table AND o.feed = e.feed AND o.file_day = e.file_day
    GROUP BY e.feed_table, e.feed, e.file_day, n)
SELECT * FROM outcomes UNION ALL SELECT feed_table, feed, file_day, outcome, CAST(lines AS BIGINT) FROM rejected WHERE lines > 0
"""


def course_going_profile(racecard_feed: DataFrame, races: DataFrame, courses: DataFrame) -> DataFrame:
    """Races per course and going, stored ones and those that the feed would add; the going is that of the kept line."""
    cards = valid_racecards(stage_racecards(racecard_feed.withColumn("going", present(F.col("going"))), "going"))
    kept = first_in_file_order(cards, ["race_id"], ["course_name", "going"])
    stored = races.join(courses, "course_id", "left").select("race_id", F.col("course_name").alias("stored_name"), F.lit(True).alias("stored"))
    name = F.when(F.col("stored"), F.col("stored_name")).otherwise(F.col("course_name"))
    return stored.join(kept, "race_id", "full").groupBy(name.alias("course_name"), "going").agg(F.count("*").alias("races_count"))


_GOING = """CASE WHEN feed = 'source1' AND going IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE going END"""
COURSE_GOING_PROFILE_SQL = f"""
WITH {staged_sql()},
goings AS (SELECT DISTINCT feed, file_day, seq, {_GOING} AS going FROM racecard_feed),
kept AS (
    SELECT v.race_id, v.course_name, g.going FROM valid_cards v JOIN goings g ON g.feed = v.feed AND g.file_day = v.file_day AND g.seq = v.seq
    QUALIFY row_number() OVER (PARTITION BY v.race_id ORDER BY v.rnk, v.file_day, v.seq) = 1),
told AS (
    SELECT c.course_name, k.going FROM races r LEFT JOIN courses c ON c.course_id = r.course_id LEFT JOIN kept k ON k.race_id = r.race_id
    UNION ALL SELECT course_name, going FROM kept WHERE race_id NOT IN (SELECT race_id FROM races))
SELECT course_name, going, COUNT(*) AS races_count FROM told GROUP BY ALL
"""


def jockey_rides_per_course(racecard_feed: DataFrame, runner_feed: DataFrame, races: DataFrame, courses: DataFrame) -> DataFrame:
    """Rides and racing days per jockey and course, from the runner lines that a load keeps."""
    cards = stage_racecards(racecard_feed)
    runs = stage_runners(runner_feed.withColumn("jockey", present(F.col("jockey"))), "jockey")
    kept = first_in_file_order(passing(checked_runners(runs, known_race_ids(cards, races))), ["race_id", "cloth_int"], ["jockey"])
    first = first_in_file_order(valid_racecards(cards), ["race_id"], ["post_time_ts", "course_name"]).withColumnRenamed("post_time_ts", "post_time")
    stored = races.join(courses, "course_id", "left").select("race_id", "post_time", "course_name")
    held = stored.unionByName(first.join(races, "race_id", "left_anti"))
    return (
        kept.where("jockey is not null").join(held, "race_id")
        .groupBy("jockey", "course_name", F.to_date("post_time").alias("day")).agg(F.count("*").alias("rides"))
        .groupBy("jockey", "course_name").agg(F.sum("rides").alias("rides"), F.count("*").alias("meetings"))
    )


JOCKEY_RIDES_PER_COURSE_SQL = f"""
WITH {staged_sql()},
known AS (SELECT race_id FROM races UNION SELECT race_id FROM valid_cards),
jockeys AS (SELECT DISTINCT feed, file_day, seq, {_GOING.replace('going', 'jockey')} AS jockey FROM runner_feed),
kept AS (
    SELECT g.race_id, j.jockey FROM good_runs g JOIN jockeys j ON j.feed = g.feed AND j.file_day = g.file_day AND j.seq = g.seq
    WHERE g.race_id IN (SELECT race_id FROM known WHERE race_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY g.race_id, g.cloth_int ORDER BY g.rnk, g.file_day, g.seq) = 1),
held AS (
    SELECT r.race_id, r.post_time, c.course_name FROM races r LEFT JOIN courses c ON c.course_id = r.course_id
    UNION ALL SELECT race_id, post_time, course_name FROM first_cards WHERE race_id NOT IN (SELECT race_id FROM races))
SELECT jockey, course_name, COUNT(*) AS rides, COUNT(DISTINCT CAST(post_time AS DATE)) AS meetings
FROM kept JOIN held ON held.race_id = kept.race_id WHERE jockey IS NOT NULL GROUP BY jockey, course_name
"""


def feed_day_gaps(racecard_feed: DataFrame, runner_feed: DataFrame) -> DataFrame:
    """Days on which a feed delivered lines of one table but none of the other."""
    days = [t.groupBy("feed", "file_day").agg(F.count("*").alias(name)) for t, name in ((racecard_feed, "racecards"), (runner_feed, "runs"))]
    missing = F.when(F.col("racecards").isNull(), "racecard_feed").otherwise("runner_feed")
    return (
        days[0].join(days[1], ["feed", "file_day"], "full").where("racecards is null or runs is null")
        .select("feed", "file_day", missing.alias("missing_table"), F.coalesce("racecards", "runs").alias("lines"))
    )


FEED_DAY_GAPS_SQL = """
WITH c AS (SELECT feed, file_day, COUNT(*) AS n FROM racecard_feed GROUP BY ALL), r AS (SELECT feed, file_day, COUNT(*) AS n FROM runner_feed GROUP BY ALL)
SELECT feed, file_day, 'runner_feed' AS missing_table, n AS lines FROM c ANTI JOIN r USING (feed, file_day)
UNION ALL SELECT feed, file_day, 'racecard_feed', n FROM r ANTI JOIN c USING (feed, file_day)
"""
