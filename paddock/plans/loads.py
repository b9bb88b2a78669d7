"""Loading feed lines into the warehouse: insert-if-absent, first row in file order wins.

A load works out every table's new rows, writes them, checks them, and only
then publishes them, all tables in one step:

1. course and horse names from *all* lines (even invalid or losing ones)
   that are not stored get ids above the stored ones;
2. races: each unstored race id's first valid racecard line, with the id of
   its course;
3. runners: each unstored (race id, cloth number)'s first valid runner line,
   with its horse's id and a new runner id;
4. quarantine: every line that breaks a rule, with the rules, unless that
   line position is already quarantined.

Stored rows never change, so a second run finds nothing new. A run that stops
before it publishes leaves nothing behind that a reader could see, and is
simply started again. Should another job publish meanwhile, the load works
its rows out anew from the tables as they then are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.dedup import first_in_file_order, first_unstored
from paddock.operators.keys import looked_up, max_id, new_dimension_rows, number_ranges, resolve_ids, sent_whole, sharing, unseen
from paddock.operators.staging import POSITION, stage_racecards, stage_runners
from paddock.operators.validation import checked_fields, checked_racecards, checked_runners, known_race_ids, passing, rejected_lines
from paddock.plans import feed_reports
from paddock.session import fix, shared_folder, written
from paddock.sources.feed_files import FEEDS, FeedFormat, numbered_feed_lines, require_fit
from paddock.sources.tables import RACECARD_FEED, STORED_TABLES
from paddock.sources.warehouse import Change, Version, Warehouse

LOAD_ORDER = ("courses", "horses", "races", "runners", "quarantine")
ALL_STEPS = frozenset(LOAD_ORDER)


class LoadCheckFailed(RuntimeError):
    """A check on the new rows failed; nothing was written."""


@dataclass
class Loaded:
    """What a load added: per table its new rows, with their names, and their number."""

    rows: dict[str, DataFrame]
    counts: dict[str, int]
    version: int = 0


def new_races(valid_cards: DataFrame, stored_races: DataFrame, courses: DataFrame) -> DataFrame:
    """race_id, post_time, course_name, course_id for race ids that are not stored.

    The first valid line in file order wins; ``courses`` must already hold
    every course name of the valid lines (stored plus new).
    """
    cards = valid_cards.withColumnRenamed("post_time_ts", "post_time")
    first = first_in_file_order(cards, ["race_id"], ["post_time", "course_name"])
    return unseen(first, stored_races, ["race_id"]).join(courses.select("course_name", "course_id"),
                                                          "course_name", "left")


def new_runners(valid_runners: DataFrame, stored_runners: DataFrame, comparable: DataFrame | None = None) -> DataFrame:
    """race_id, cloth_number, horse_id, starting_price, runner_id for unstored keys.

    The lines carry their horse's id instead of its name, so that little has to
    move to find each key's first line, and the rows can be stored in the order
    of their keys. Runner ids continue above the largest stored id, ranked by
    (race_id, cloth_number), so they do not depend on partitioning. Where only
    some stored runners can have the lines' keys, ``comparable`` holds those.
    """
    key = ["race_id", "cloth_number"]
    rows = valid_runners.withColumnRenamed("cloth_int", "cloth_number")
    fresh = first_unstored(rows, stored_runners if comparable is None else comparable, key, ["horse_id", "starting_price"])
    return number_ranges(fresh, key, "runner_id", max_id(stored_runners, "runner_id"))


def new_quarantine(rejected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rejected line copies whose position is not quarantined yet."""
    key = ["feed_table", *POSITION]
    return rejected.join(stored.select(*key).distinct(), key, "left_anti")


def _require_none(df: DataFrame, condition: Column, what: str) -> None:
    if not df.where(condition).isEmpty():
        raise LoadCheckFailed(what)


def add_new_rows(change: Change, staged_cards: DataFrame, staged_runners: DataFrame, steps: Iterable[str] = ALL_STEPS,
                 quarantine_of: tuple[str, ...] = ("racecard_feed", "runner_feed"), horse_names: DataFrame | None = None,
                 on_written: Callable[[str], None] | None = None, races_known: bool = False, few_lines: bool = False) -> Loaded:
    """Write and check the new rows of each table in ``steps`` as part of ``change``, which stays unpublished.

    ``quarantine_of`` names the feed tables whose rejected lines the
    quarantine step takes. ``horse_names`` (rows with a horse_name column)
    supplies the horse candidates when they are not just ``staged_runners``.
    ``on_written`` hears of each table whose rows have been written.
    ``races_known`` says that no runner line is of an unknown race, and
    ``few_lines`` that there are far fewer runner lines than stored runners.
    """
    steps = frozenset(steps)
    spark = change.warehouse.spark
    shared_folder(spark)
    courses, horses, races, runners = (change.before(name) for name in STORED_TABLES)
    rows: dict[str, DataFrame] = {}

    def add(name: str) -> DataFrame:
        """Write a table's new rows."""
        stored = change.append(name, rows[name]) if name in steps else rows[name]
        if on_written is not None and name in steps:
            on_written(name)
        return stored

    checked_cards = checked_racecards(staged_cards)
    if steps & {"courses", "races"}:
        rows["courses"] = new_dimension_rows(staged_cards, courses, "course_name", "course_id")
        courses = courses.unionByName(add("courses"))
    if steps & {"horses", "runners"}:
        candidates = staged_runners if horse_names is None else horse_names
        rows["horses"] = new_dimension_rows(candidates, horses, "horse_name", "horse_id")
        horses = horses.unionByName(add("horses"))

    if steps & {"runners", "quarantine"}:
        checked_runs = checked_fields(staged_runners) if races_known else checked_runners(staged_runners, known_race_ids(staged_cards, races))
    if "races" in steps:
        rows["races"] = new_races(passing(checked_cards), races, courses)
        _require_none(add("races"), F.col("course_id").isNull(), "a new race names a course without an id")
    if "runners" in steps:
        comparable = sharing(runners.select("race_id", "cloth_number"), staged_runners, "race_id") if few_lines else None
        rows["runners"] = new_runners(resolve_ids(passing(checked_runs), looked_up(horses), "horse_name", "horse_id"), runners, comparable)
        _require_none(add("runners"), F.col("horse_id").isNull(), "a new runner names a horse without an id")
        rows["runners"] = rows["runners"].join(looked_up(horses.dropDuplicates(["horse_id"])), "horse_id", "left")
    if "quarantine" in steps:
        parts = {"racecard_feed": checked_cards, "runner_feed": checked_runs}
        rejected = reduce(DataFrame.unionByName, [rejected_lines(parts[table], table) for table in quarantine_of])
        rows["quarantine"] = new_quarantine(rejected, change.before("quarantine"))
        add("quarantine")
    return Loaded({name: rows[name] for name in rows if name in steps}, {name: change.counts[name] for name in LOAD_ORDER if name in steps})


def load(wh: Warehouse, staged_cards: DataFrame, staged_runners: DataFrame, steps: Iterable[str] = ALL_STEPS,
         on_written: Callable[[str], None] | None = None, quarantine_of: tuple[str, ...] = ("racecard_feed", "runner_feed"),
         horse_names: DataFrame | None = None, races_known: bool = False) -> Loaded:
    """Write, check and publish one load."""
    tried: tuple[Version, DataFrame] | None = None

    def add(change: Change) -> tuple[Loaded, Change]:
        nonlocal tried
        names = horse_names
        if tried is not None and change.still_has("horses", tried[0]):
            names = tried[1]  # another job published first; names stored before that still are
        loaded = add_new_rows(change, staged_cards, staged_runners, steps, quarantine_of, names, on_written, races_known)
        if "horses" in loaded.rows:
            tried = change.base, loaded.rows["horses"]
        return loaded, change

    loaded, change = wh.apply(add)
    loaded.version = change.number
    return loaded


def load_delivery(wh: Warehouse, root: str, feeds: tuple[FeedFormat, ...] = FEEDS) -> Loaded:
    """Load a folder of delivered feed files, of both feeds or of those in ``feeds``.

    A delivery with a missing or damaged file fails before anything is
    written; single lines that break a rule go to the quarantine.
    """
    require_fit(wh.spark, root, feeds)
    cards = stage_racecards(numbered_feed_lines(wh.spark, root, "racecards", feeds))
    runners = stage_runners(numbered_feed_lines(wh.spark, root, "runners", feeds))
    return load(wh, cards, runners)


def inserted_summary(wh: Warehouse, loaded: Loaded) -> DataFrame:
    """table_name, inserted: one row per loaded table, in load order."""
    return wh.spark.createDataFrame(list(loaded.counts.items()), "table_name string, inserted bigint")


def runners_added(wh: Warehouse, *parts: tuple[Loaded, dict[str, str | int]]) -> DataFrame:
    """race_id, cloth_number, horse_name, starting_price, post_time, course_name of the runners that some loads added.

    Each load comes with further columns for its own rows, by name. The races'
    times and courses are those stored now; they and the horses are looked up
    once for the runners of all loads.
    """
    def stored(loaded: Loaded) -> DataFrame:
        until = wh.version(loaded.version)
        return wh.rows_since("runners", wh.version(loaded.version - 1) if loaded.counts["runners"] else until, until)

    added = reduce(DataFrame.unionByName, [stored(loaded).withColumns({name: F.lit(value) for name, value in more.items()}) for loaded, more in parts])
    return (
        added.join(wh.table("races"), "race_id", "left").join(wh.table("horses"), "horse_id").join(wh.table("courses"), "course_id", "left")
        .select(*parts[0][1], "race_id", "cloth_number", "horse_name", "starting_price", "post_time", "course_name")
    )


def admit_waiting_runners(wh: Warehouse, staged_runners: DataFrame) -> Loaded:
    """Load quarantined runner lines whose race has been stored since, and take them out of the quarantine.

    ``staged_runners`` holds the lines as they were delivered.
    """
    def admit(change: Change) -> tuple[Loaded, Change]:
        quarantine = change.before("quarantine")
        waiting = quarantine.where((F.col("feed_table") == "runner_feed") & (F.col("rules") == F.array(F.lit("unknown_race"))))
        places = sent_whole(written(waiting.select(*POSITION).distinct(), "waiting-lines"))
        lines = staged_runners.join(places, list(POSITION), "left_semi")
        ready = lines.join(change.before("races").select("race_id"), "race_id", "left_semi").transform(fix)
        if ready.isEmpty():
            return Loaded({}, {"horses": 0, "runners": 0}), change
        no_cards = stage_racecards(wh.spark.createDataFrame([], RACECARD_FEED))
        loaded = add_new_rows(change, no_cards, ready, steps={"horses", "runners"}, races_known=True, few_lines=True)
        settled = ready.select(F.lit("runner_feed").alias("feed_table"), *POSITION).distinct()
        change.replace("quarantine", quarantine.join(settled, settled.columns, "left_anti"))
        return loaded, change

    loaded, change = wh.apply(admit)
    loaded.version = change.number
    return loaded


# ---- reference SQL -------------------------------------------------------------------
# The same results in plain SQL over tables named like the feed and stored
# tables; the tests run them in DuckDB. New ids are the stored maximum plus
# the rank of the natural key in binary (code point) order.

def load_sql(lines: str | None = None) -> str:
    staged = feed_reports.staged_sql(lines)
    return f"""
WITH {staged},
known AS (SELECT race_id FROM races UNION SELECT race_id FROM valid_cards),
ok_runs AS (SELECT * FROM good_runs WHERE race_id IN (SELECT race_id FROM known WHERE race_id IS NOT NULL)),
first_ok_runs AS (
    SELECT race_id, cloth_int AS cloth_number, horse_name, starting_price FROM ok_runs
    QUALIFY row_number() OVER (PARTITION BY race_id, cloth_int
                               ORDER BY rnk, file_day, seq, horse_name, starting_price) = 1),
new_courses AS (
    SELECT (SELECT COALESCE(MAX(course_id), 0) FROM courses) + row_number() OVER (ORDER BY course_name) AS course_id,
           course_name
    FROM (SELECT DISTINCT course_name FROM cards WHERE course_name IS NOT NULL
          EXCEPT SELECT course_name FROM courses)),
new_horses AS (
    SELECT (SELECT COALESCE(MAX(horse_id), 0) FROM horses) + row_number() OVER (ORDER BY horse_name) AS horse_id,
           horse_name
    FROM (SELECT DISTINCT horse_name FROM runs WHERE horse_name IS NOT NULL
          EXCEPT SELECT horse_name FROM horses)),
new_races AS (
    SELECT race_id, post_time, course_name FROM first_cards WHERE race_id NOT IN (SELECT race_id FROM races)),
new_runners AS (
    SELECT f.* FROM first_ok_runs f
    WHERE NOT EXISTS (SELECT 1 FROM runners r WHERE r.race_id = f.race_id AND r.cloth_number = f.cloth_number)),
rejected AS (
    SELECT feed, file_day, seq FROM cards
    WHERE race_id IS NULL OR course_name IS NULL OR post_time_ts IS NULL
    UNION ALL
    SELECT feed, file_day, seq FROM runs
    WHERE race_id IS NULL OR horse_name IS NULL OR cloth_int IS NULL
       OR race_id NOT IN (SELECT race_id FROM known WHERE race_id IS NOT NULL)),
summary AS (
    SELECT 'courses' AS table_name, (SELECT COUNT(*) FROM new_courses) AS inserted, 1 AS pos
    UNION ALL SELECT 'horses', (SELECT COUNT(*) FROM new_horses), 2
    UNION ALL SELECT 'races', (SELECT COUNT(*) FROM new_races), 3
    UNION ALL SELECT 'runners', (SELECT COUNT(*) FROM new_runners), 4
    UNION ALL SELECT 'quarantine', (SELECT COUNT(*) FROM rejected), 5)
"""


INCREMENTAL_RELOAD_SQL = load_sql() + "SELECT table_name, inserted FROM summary ORDER BY pos"
LOAD_CSV_SOURCE_SQL = load_sql("feed = 'source1'") + "SELECT table_name, inserted FROM summary ORDER BY pos"
LOAD_JSONL_SOURCE_SQL = load_sql("feed = 'source2'") + "SELECT table_name, inserted FROM summary ORDER BY pos"
UPSERT_COURSES_SQL = load_sql() + "SELECT course_id, course_name FROM new_courses"
UPSERT_HORSES_SQL = load_sql() + "SELECT horse_id, horse_name FROM new_horses"
ASSIGN_SURROGATE_IDS_SQL = load_sql() + "SELECT horse_name, horse_id FROM new_horses"
INSERT_RACES_SQL = load_sql() + "SELECT race_id, post_time, course_name FROM new_races"
INSERT_RUNNERS_SQL = load_sql() + "SELECT race_id, cloth_number, horse_name, starting_price FROM new_runners"
RESUME_AFTER_STOP_SQL = load_sql() + """
SELECT 'courses' AS table_name, (SELECT COUNT(*) FROM courses) + (SELECT COUNT(*) FROM new_courses) AS row_count,
       (SELECT COUNT(DISTINCT course_name) FROM courses) + (SELECT COUNT(*) FROM new_courses) AS natural_keys
UNION ALL SELECT 'horses', (SELECT COUNT(*) FROM horses) + (SELECT COUNT(*) FROM new_horses),
       (SELECT COUNT(DISTINCT horse_name) FROM horses) + (SELECT COUNT(*) FROM new_horses)
UNION ALL SELECT 'races', (SELECT COUNT(*) FROM races) + (SELECT COUNT(*) FROM new_races),
       (SELECT COUNT(DISTINCT race_id) FROM races) + (SELECT COUNT(*) FROM new_races)
UNION ALL SELECT 'runners', (SELECT COUNT(*) FROM runners) + (SELECT COUNT(*) FROM new_runners),
       (SELECT COUNT(*) FROM (SELECT DISTINCT race_id, cloth_number FROM runners)) + (SELECT COUNT(*) FROM new_runners)
"""

_ADDED = """
SELECT n.race_id, n.cloth_number, n.horse_name, n.starting_price, COALESCE(r.post_time, a.post_time) AS post_time,
       CASE WHEN r.race_id IS NOT NULL THEN c.course_name ELSE a.course_name END AS course_name
FROM new_runners n LEFT JOIN races r ON r.race_id = n.race_id LEFT JOIN courses c ON c.course_id = r.course_id
LEFT JOIN new_races a ON a.race_id = n.race_id
"""
RUNNERS_ADDED_SQL = load_sql() + _ADDED


def successive_loads_sql(first_until: str) -> str:
    """Runners added by a load of what came before a day, and by a later load of everything."""
    return f"""
WITH one AS ({load_sql(f"file_day < DATE '{first_until}'") + _ADDED}), every AS ({RUNNERS_ADDED_SQL}),
early AS (SELECT DISTINCT race_id, post_time, course_name FROM ({load_sql(f"file_day < DATE '{first_until}'")} SELECT * FROM new_races))
SELECT 1 AS run, * FROM one
UNION ALL
SELECT 2, e.race_id, e.cloth_number, e.horse_name, e.starting_price, COALESCE(y.post_time, e.post_time), COALESCE(y.course_name, e.course_name)
FROM every e LEFT JOIN early y ON y.race_id = e.race_id
WHERE NOT EXISTS (SELECT 1 FROM one o WHERE o.race_id = e.race_id AND o.cloth_number = e.cloth_number)
"""


SUCCESSIVE_DAILY_LOADS_SQL = successive_loads_sql("2025-05-01")
