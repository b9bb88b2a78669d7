"""Reports over the stored tables: courses, horses, races and runners.

Each report is a function from DataFrames to a DataFrame. Joins are written
so that the large side (runners) streams and the small or pre-aggregated side
is built; adaptive execution turns builds that measure small into broadcasts
and splits the partition of a hot horse (such as the unregistered-horse
placeholder, which carries a large share of all runners) before it reaches a
single task. Distinct counts are exact unless the report says it estimates.

Each ``*_SQL`` constant states the same result in plain SQL over tables of the
same names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_racecourses(courses: DataFrame) -> DataFrame:
    """How many courses are stored, including courses that have no race."""
    return courses.agg(F.count(F.lit(1)).alias("total_racecourses"))


TOTAL_RACECOURSES_SQL = """
SELECT COUNT(*) AS total_racecourses FROM courses
"""


def races_per_horse(runners: DataFrame) -> DataFrame:
    """Exact number of distinct races each horse has runners in.

    Spark plans the distinct count as two aggregations: first on
    (horse_id, race_id), which spreads a hot horse over many tasks, then a
    per-horse count of already-distinct pairs.
    """
    return runners.groupBy("horse_id").agg(F.count_distinct("race_id").alias("n_races"))


RACES_PER_HORSE_SQL = """
SELECT horse_id, COUNT(DISTINCT race_id) AS n_races FROM runners GROUP BY horse_id
"""


def horses_in_several_races(runners: DataFrame, horses: DataFrame) -> DataFrame:
    """Horses whose runners name more than one distinct race, with their names."""
    several = races_per_horse(runners).where(F.col("n_races") > 1)
    return several.join(horses, "horse_id", "left").select("horse_id", "horse_name", "n_races")


HORSES_IN_SEVERAL_RACES_SQL = """
SELECT r.horse_id, h.horse_name, r.n_races
FROM (SELECT horse_id, COUNT(DISTINCT race_id) AS n_races FROM runners GROUP BY horse_id) r
LEFT JOIN horses h ON h.horse_id = r.horse_id
WHERE r.n_races > 1
"""


def multi_race_horses(horses: DataFrame, runners: DataFrame, races: DataFrame, courses: DataFrame) -> DataFrame:
    """Every entry of each horse that runs in more than one distinct race.

    One row per runner of a qualifying horse whose race and course are
    stored, sorted by horse name (code point order) and post time. A horse
    entered twice in one race gives two rows but counts as one race.
    """
    qualifying = (
        races_per_horse(runners)
        .where(F.col("n_races") > 1)
        .join(horses, "horse_id")
        .select("horse_id", "horse_name")
    )
    entries = runners.select("horse_id", "race_id").join(qualifying, "horse_id")
    race_course = races.join(courses, "course_id").select("race_id", "course_name", "post_time")
    return (
        entries.join(race_course, "race_id")
        .select("horse_name", "course_name", "post_time")
        .orderBy("horse_name", "post_time")
    )


MULTI_RACE_HORSES_SQL = """
WITH entered AS (SELECT DISTINCT horse_id, race_id FROM runners WHERE race_id IS NOT NULL),
regulars AS (SELECT horse_id FROM entered GROUP BY horse_id HAVING count(*) >= 2)
SELECT horse_name, course_name, post_time
FROM regulars
JOIN runners USING (horse_id)
JOIN horses USING (horse_id)
JOIN races USING (race_id)
JOIN courses USING (course_id)
ORDER BY horse_name, post_time
"""


def races_per_hour(races: DataFrame) -> DataFrame:
    """Races in each hour of each calendar day of the zoneless post time."""
    return (
        races.groupBy(
            F.to_date("post_time").alias("race_date"),
            F.hour("post_time").cast("int").alias("race_hour"),
        )
        .agg(F.count(F.lit(1)).alias("races_count"))
        .orderBy("race_date", "race_hour")
    )


RACES_PER_HOUR_SQL = """
SELECT CAST(post_time AS DATE) AS race_date, CAST(hour(post_time) AS INTEGER) AS race_hour,
       COUNT(*) AS races_count
FROM races GROUP BY 1, 2 ORDER BY 1, 2
"""


def table_row_counts(courses: DataFrame, horses: DataFrame, races: DataFrame, runners: DataFrame) -> DataFrame:
    """Row count of each stored table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (("courses", courses), ("horses", horses), ("races", races), ("runners", runners))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'courses' AS table_name, COUNT(*) AS row_count FROM courses
UNION ALL SELECT 'horses', COUNT(*) FROM horses
UNION ALL SELECT 'races', COUNT(*) FROM races
UNION ALL SELECT 'runners', COUNT(*) FROM runners
"""


def runner_details(runners: DataFrame, horses: DataFrame, races: DataFrame, courses: DataFrame) -> DataFrame:
    """Every runner with its horse name, post time and course name (inner matches only)."""
    race_course = races.join(courses, "course_id").select("race_id", "post_time", "course_name")
    return (
        runners.join(race_course, "race_id")
        .join(horses, "horse_id")
        .select("runner_id", "race_id", "cloth_number", "starting_price", "horse_name", "post_time", "course_name")
    )


RUNNER_DETAILS_SQL = """
SELECT ru.runner_id, ru.race_id, ru.cloth_number, ru.starting_price, h.horse_name, ra.post_time, c.course_name
FROM runners ru
JOIN horses h ON h.horse_id = ru.horse_id
JOIN races ra ON ra.race_id = ru.race_id
JOIN courses c ON c.course_id = ra.course_id
"""


def approx_distinct_horses_per_course(runners: DataFrame, races: DataFrame, courses: DataFrame,
                                      relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct horses that ran at each course (HyperLogLog++).

    The sketch is merged map-side, so the shuffle carries one small sketch
    per course per task instead of the (course, horse) pairs an exact count
    would need.
    """
    race_course = races.join(courses, "course_id").select("race_id", "course_id", "course_name")
    return (
        runners.select("race_id", "horse_id")
        .join(race_course, "race_id")
        .groupBy("course_id", "course_name")
        .agg(F.approx_count_distinct("horse_id", relative_sd).alias("horses"))
    )


def field_sizes(runners: DataFrame, races: DataFrame) -> DataFrame:
    """race_id, course_id, post_time and field (runners with that race id; 0 if none) per stored race."""
    counts = runners.groupBy("race_id").agg(F.count(F.lit(1)).alias("field"))
    return (
        races.join(counts, "race_id", "left")
        .select("race_id", "course_id", "post_time", F.coalesce("field", F.lit(0)).cast("long").alias("field"))
    )


def approx_field_size_quantiles(runners: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of field size per course.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/accuracy of the group size.
    """
    quantiles = F.percentile_approx("field", [0.5, 0.9], accuracy)
    return (
        field_sizes(runners, races)
        .groupBy("course_id")
        .agg(quantiles.alias("q"))
        .select("course_id", F.col("q")[0].alias("median_field"), F.col("q")[1].alias("p90_field"))
    )


def courses_without_races(courses: DataFrame, races: DataFrame) -> DataFrame:
    """Stored courses that no stored race uses."""
    return courses.join(races.select("course_id").distinct(), "course_id", "left_anti").select("course_id", "course_name")


COURSES_WITHOUT_RACES_SQL = """
SELECT course_id, course_name FROM courses c
WHERE NOT EXISTS (SELECT 1 FROM races r WHERE r.course_id = c.course_id)
"""


def horses_without_runners(horses: DataFrame, runners: DataFrame) -> DataFrame:
    """Stored horses that have no stored runner."""
    return horses.join(runners.select("horse_id").distinct(), "horse_id", "left_anti").select("horse_id", "horse_name")


HORSES_WITHOUT_RUNNERS_SQL = """
SELECT horse_id, horse_name FROM horses h
WHERE NOT EXISTS (SELECT 1 FROM runners r WHERE r.horse_id = h.horse_id)
"""


def field_size_per_race(races: DataFrame, runners: DataFrame, courses: DataFrame) -> DataFrame:
    """Runners per stored race, with its post time and course name."""
    return (
        field_sizes(runners, races)
        .join(courses, "course_id", "left")
        .select("race_id", "post_time", "course_name", F.col("field").alias("runners_count"))
    )


FIELD_SIZE_PER_RACE_SQL = """
SELECT r.race_id, r.post_time, c.course_name, COALESCE(n.cnt, 0) AS runners_count
FROM races r
LEFT JOIN (SELECT race_id, COUNT(*) AS cnt FROM runners GROUP BY race_id) n ON n.race_id = r.race_id
LEFT JOIN courses c ON c.course_id = r.course_id
"""


def races_per_course_day(races: DataFrame, courses: DataFrame) -> DataFrame:
    """Races per course and calendar day, with the first and last post time."""
    per_day = races.groupBy("course_id", F.to_date("post_time").alias("race_date")).agg(
        F.count(F.lit(1)).alias("races_count"),
        F.min("post_time").alias("first_post"),
        F.max("post_time").alias("last_post"),
    )
    return per_day.join(courses, "course_id", "left").select(
        "course_id", "race_date", "course_name", "races_count", "first_post", "last_post"
    )


RACES_PER_COURSE_DAY_SQL = """
SELECT r.course_id, CAST(r.post_time AS DATE) AS race_date, ANY_VALUE(c.course_name) AS course_name,
       COUNT(*) AS races_count, MIN(r.post_time) AS first_post, MAX(r.post_time) AS last_post
FROM races r LEFT JOIN courses c ON c.course_id = r.course_id
GROUP BY r.course_id, CAST(r.post_time AS DATE)
"""


def horse_career_span(horses: DataFrame, runners: DataFrame, races: DataFrame) -> DataFrame:
    """Per horse with a stored race: distinct races, first and last post time."""
    runs = runners.select("horse_id", "race_id").join(races.select("race_id", "post_time"), "race_id")
    spans = runs.groupBy("horse_id").agg(
        F.count_distinct("race_id").alias("n_races"),
        F.min("post_time").alias("first_post"),
        F.max("post_time").alias("last_post"),
    )
    return spans.join(horses, "horse_id", "left").select("horse_id", "horse_name", "n_races", "first_post", "last_post")


HORSE_CAREER_SPAN_SQL = """
SELECT s.horse_id, h.horse_name, s.n_races, s.first_post, s.last_post
FROM (
    SELECT ru.horse_id, COUNT(DISTINCT ru.race_id) AS n_races,
           MIN(ra.post_time) AS first_post, MAX(ra.post_time) AS last_post
    FROM runners ru JOIN races ra ON ra.race_id = ru.race_id
    GROUP BY ru.horse_id
) s LEFT JOIN horses h ON h.horse_id = s.horse_id
"""


def double_entries_in_race(runners: DataFrame) -> DataFrame:
    """Horses stored under more than one cloth number in the same race."""
    return (
        runners.groupBy("race_id", "horse_id")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
    )


DOUBLE_ENTRIES_IN_RACE_SQL = """
SELECT race_id, horse_id, COUNT(*) AS entries FROM runners GROUP BY race_id, horse_id HAVING COUNT(*) > 1
"""


def find_by_name(table: DataFrame, name_col: str, name: str) -> DataFrame:
    """The stored row whose name equals ``name`` exactly, or no row.

    The equality is pushed into the Parquet scan, so row groups whose
    min/max statistics exclude the name are skipped.
    """
    return table.where(F.col(name_col) == F.lit(name))


def table_key_counts(courses: DataFrame, horses: DataFrame, races: DataFrame, runners: DataFrame) -> DataFrame:
    """table_name, row_count, natural_keys: rows and distinct natural keys of each stored table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(*key).alias("natural_keys"))
        .select(F.lit(name).alias("table_name"), "row_count", "natural_keys")
        for name, df, key in (
            ("courses", courses, ["course_name"]),
            ("horses", horses, ["horse_name"]),
            ("races", races, ["race_id"]),
            ("runners", runners, ["race_id", "cloth_number"]),
        )
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
