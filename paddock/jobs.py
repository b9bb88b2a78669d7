"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Each reads only the
tables it needs from ``folder`` (one ``<table>.parquet`` dataset per table)
and returns a lazy DataFrame; nothing is collected to the driver. Jobs that
write (loads, layout, exports) put their output in a new folder under the
session's shared checkpoint folder and return a small summary DataFrame.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.conform import FEED_PRECEDENCE
from paddock.operators import audits, staging, validation
from paddock.operators.keys import looked_up, new_dimension_rows, resolve_ids
from paddock.plans import delivery_reports, feed_reports, form_reports, loads, migrations, stored_reports, upkeep
from paddock.session import scratch_path
from paddock.sources import layout, relational
from paddock.sources.tables import STORED_TABLES, Tables
from paddock.sources.warehouse import Version, Warehouse


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _stored(t: Tables) -> dict[str, DataFrame]:
    return {"courses": t.courses, "horses": t.horses, "races": t.races, "runners": t.runners}


def _cards(t: Tables) -> DataFrame:
    return staging.stage_racecards(t.racecard_feed)


def _runners(t: Tables) -> DataFrame:
    return staging.stage_runners(t.runner_feed)


# ---- stored-table reports -------------------------------------------------------------

def total_racecourses(spark: SparkSession, folder: str) -> DataFrame:
    return stored_reports.total_racecourses(_t(spark, folder).courses)


def multi_race_horses(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.multi_race_horses(t.horses, t.runners, t.races, t.courses)


def races_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return stored_reports.races_per_hour(_t(spark, folder).races)


def races_per_horse(spark: SparkSession, folder: str) -> DataFrame:
    return stored_reports.races_per_horse(_t(spark, folder).runners)


def horses_in_several_races(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.horses_in_several_races(t.runners, t.horses)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.table_row_counts(t.courses, t.horses, t.races, t.runners)


def runner_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.runner_details(t.runners, t.horses, t.races, t.courses)


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_not_null(_stored(_t(spark, folder)))


def audit_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_unique_keys(_stored(_t(spark, folder)))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_foreign_keys(_stored(_t(spark, folder)))


def approx_distinct_horses_per_course(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.approx_distinct_horses_per_course(t.runners, t.races, t.courses)


def approx_field_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.approx_field_size_quantiles(t.runners, t.races)


def courses_without_races(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.courses_without_races(t.courses, t.races)


def horses_without_runners(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.horses_without_runners(t.horses, t.runners)


def field_size_per_race(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.field_size_per_race(t.races, t.runners, t.courses)


def races_per_course_day(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.races_per_course_day(t.races, t.courses)


def horse_career_span(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stored_reports.horse_career_span(t.horses, t.runners, t.races)


def double_entries_in_race(spark: SparkSession, folder: str) -> DataFrame:
    return stored_reports.double_entries_in_race(_t(spark, folder).runners)


def find_horse_id(spark: SparkSession, folder: str, name: str = "Unnamed (IRE)") -> DataFrame:
    """Id of one horse by exact name; by default the unregistered-horse placeholder."""
    return stored_reports.find_by_name(_t(spark, folder).horses, "horse_name", name)


def find_course_id(spark: SparkSession, folder: str, name: str = "Brackmoor") -> DataFrame:
    """Id of one course by exact name."""
    return stored_reports.find_by_name(_t(spark, folder).courses, "course_name", name)


# ---- feed staging, validation and reports ----------------------------------------------

def stage_racecards(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(_t(spark, folder))


def stage_runners(spark: SparkSession, folder: str) -> DataFrame:
    return _runners(_t(spark, folder))


def validate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Write every feed line that a load must reject to the quarantine; returns the lines' positions and broken rules."""
    wh = open_warehouse(spark, folder, ("races",))
    loads.load(wh, *_feeds(_t(spark, folder)), steps={"quarantine"})
    return validation.broken_rules(wh.table("quarantine"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.quarantine_summary(_cards(t), _runners(t), t.races)


def orphan_feed_runners(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.orphan_feed_runners(_cards(t), _runners(t), t.races)


def dedup_racecards_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.first_racecards(_cards(_t(spark, folder)))


def dedup_runners_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.first_runners(_runners(_t(spark, folder)))


def feed_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.feed_daily_volume(_cards(t), _runners(t))


def repeated_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.repeated_feed_lines(t.racecard_feed, t.runner_feed)


def feed_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.feed_name_counts(_cards(t), _runners(t))


def distinct_feed_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.distinct_feed_names(_cards(t), _runners(t))


def new_race_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.new_race_ids(_cards(t), t.races)


def dropped_corrections(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.dropped_corrections(_cards(t), t.races, t.courses)


def dropped_horse_substitutions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.dropped_horse_substitutions(_runners(t), t.runners, t.horses)


def cross_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.cross_feed_conflicts(_cards(_t(spark, folder)))


def late_racecards(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.late_racecards(_cards(_t(spark, folder)))


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed_reports.name_variant_groups(t.courses, t.horses, _cards(t), _runners(t))


def resolve_horse_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    rows = _runners(t).select("feed", "file_day", "seq", "horse_name")
    return resolve_ids(rows, looked_up(t.horses), "horse_name", "horse_id").select(
        "feed", "file_day", "seq", "horse_name", "horse_id")


def resolve_course_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    rows = _cards(t).select("feed", "file_day", "seq", "course_name")
    return resolve_ids(rows, t.courses, "course_name", "course_id").select(
        "feed", "file_day", "seq", "course_name", "course_id")


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for horse names in the runner feed that are not stored yet (not written anywhere)."""
    t = _t(spark, folder)
    return new_dimension_rows(_runners(t), t.horses, "horse_name", "horse_id").select("horse_name", "horse_id")


def trace_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery_reports.trace_feed_lines(_cards(t), _runners(t), t.races, t.runners)


def course_going_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery_reports.course_going_profile(t.racecard_feed, t.races, t.courses)


def jockey_rides_per_course(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery_reports.jockey_rides_per_course(t.racecard_feed, t.runner_feed, t.races, t.courses)


def feed_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery_reports.feed_day_gaps(t.racecard_feed, t.runner_feed)


# ---- form and market ---------------------------------------------------------------------

def horse_rest_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return form_reports.horse_rest_days(t.runners, t.races)


def runner_starting_price_ranks(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return form_reports.runner_starting_price_ranks(t.runners, t.races)


def runner_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return form_reports.runner_price_moves(_cards(t), _runners(t), t.races)


def horse_head_to_heads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return form_reports.horse_head_to_heads(t.runners, t.races)


def runner_form_guide(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return form_reports.runner_form_guide(t.runners, t.races)


def suspect_race_times(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return form_reports.suspect_race_times(t.races, t.courses)


# ---- loads into a warehouse -------------------------------------------------------------

def open_warehouse(spark: SparkSession, folder: str,
                   names: tuple[str, ...] = ("courses", "horses", "races", "runners")) -> Warehouse:
    """A new warehouse under the shared folder that starts from the folder's stored tables in ``names``.

    The given tables are read where they lie; only what a job adds or changes is written.
    """
    return Warehouse.open(spark, scratch_path(spark, "warehouse")).seed(folder, names)


def _feeds(t: Tables, feed: str | None = None) -> tuple[DataFrame, DataFrame]:
    cards, runners = _cards(t), _runners(t)
    if feed is not None:
        cards, runners = cards.where(F.col("feed") == feed), runners.where(F.col("feed") == feed)
    return cards, runners


def _reload(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, folder)
    cards, runners = _feeds(_t(spark, folder), feed)
    return loads.inserted_summary(wh, loads.load(wh, cards, runners))


def incremental_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds on top of the stored tables; rows inserted per table (and quarantined)."""
    return _reload(spark, folder)


def load_csv_source(spark: SparkSession, folder: str) -> DataFrame:
    """The same load restricted to the comma-separated feed (source1)."""
    return _reload(spark, folder, "source1")


def load_jsonl_source(spark: SparkSession, folder: str) -> DataFrame:
    """The same load restricted to the JSON Lines feed (source2)."""
    return _reload(spark, folder, "source2")


def upsert_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen racecard course names to courses; returns the rows added."""
    wh = open_warehouse(spark, folder, ("courses",))
    cards, runners = _feeds(_t(spark, folder))
    plan = loads.load(wh, cards, runners, steps={"courses"})
    return plan.rows["courses"].select("course_id", "course_name")


def upsert_horses(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen runner horse names to horses; returns the rows added."""
    wh = open_warehouse(spark, folder, ("horses",))
    cards, runners = _feeds(_t(spark, folder))
    plan = loads.load(wh, cards, runners, steps={"horses"})
    return plan.rows["horses"].select("horse_id", "horse_name")


def insert_races(spark: SparkSession, folder: str) -> DataFrame:
    """Append unstored races (and their new courses), quarantine bad racecard lines; returns the races added."""
    wh = open_warehouse(spark, folder, ("courses", "races"))
    cards, runners = _feeds(_t(spark, folder))
    plan = loads.load(wh, cards, runners, steps={"courses", "races", "quarantine"},
                      quarantine_of=("racecard_feed",))
    return plan.rows["races"].select("race_id", "post_time", "course_name")


def insert_runners(spark: SparkSession, folder: str) -> DataFrame:
    """Append unstored runners, quarantine bad runner lines; returns the runners added.

    Their new horses, races and courses are stored first, so no runner is left without its race.
    """
    wh = open_warehouse(spark, folder)
    cards, runners = _feeds(_t(spark, folder))
    plan = loads.load(wh, cards, runners, steps={"courses", "horses", "races", "runners", "quarantine"},
                      quarantine_of=("runner_feed",))
    return plan.rows["runners"].select("race_id", "cloth_number", "horse_name", "starting_price")


class StopRequested(RuntimeError):
    """Raised on purpose to stop a load between two table writes."""


def resume_after_stop(spark: SparkSession, folder: str, stop_after: str = "races") -> DataFrame:
    """Recovery drill: stop a full load right after the rows of ``stop_after`` are written, run it again, report the tables.

    Returns table_name, row_count, natural_keys for the four stored tables;
    they equal the figures of one uninterrupted load.
    """
    wh = open_warehouse(spark, folder)
    cards, runners = _feeds(_t(spark, folder))

    def stop(table: str) -> None:
        if table == stop_after:
            raise StopRequested(table)

    try:
        loads.load(wh, cards, runners, on_written=stop)
    except StopRequested:
        pass
    loads.load(wh, cards, runners)
    return stored_reports.table_key_counts(wh.table("courses"), wh.table("horses"),
                                           wh.table("races"), wh.table("runners"))


def successive_daily_loads(spark: SparkSession, folder: str, first_until: str = "2025-05-01") -> DataFrame:
    """Two loads in sessions of their own, which know of each other only through the warehouse's path.

    The first takes what was delivered before ``first_until``, the second
    everything. Returns the runners that each of them added.
    """
    path = open_warehouse(spark, folder).root
    told = []
    for run, until in ((1, first_until), (2, "9999-12-31")):
        session = spark.newSession()
        cards, runners = (lines.where(F.col("file_day") < F.lit(until).cast("date")) for lines in _feeds(_t(session, folder)))
        told.append((loads.load(Warehouse.open(session, path), cards, runners), {"run": run}))
    return loads.runners_added(Warehouse.open(spark, path), *told)


def load_sources_concurrently(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds at the same time on one warehouse; returns the runners added, with the feed they came from.

    Each load then admits runners that were waiting for a race. Whichever ends
    last finds the races of both.
    """
    path = open_warehouse(spark, folder).root

    def run(feed: str) -> list[tuple[loads.Loaded, dict[str, str]]]:
        session = spark.newSession()
        wh, t = Warehouse.open(session, path), _t(session, folder)
        told = [(loads.load(wh, *_feeds(t, feed)), {"feed": feed})]
        return told + [(loads.admit_waiting_runners(wh, _feeds(t, other)[1]), {"feed": other}) for other in FEED_PRECEDENCE]

    with ThreadPoolExecutor(len(FEED_PRECEDENCE)) as pool:
        done = [part for told in pool.map(run, FEED_PRECEDENCE) for part in told]
    return loads.runners_added(Warehouse.open(spark, path), *done).select(
        "race_id", "cloth_number", "feed", "horse_name", "starting_price", "post_time", "course_name")


def load_feed_files(spark: SparkSession, folder: str, delivery: str) -> DataFrame:
    """Load a folder of delivered files on top of the folder's stored tables; returns the runners added."""
    wh = open_warehouse(spark, folder)
    return loads.runners_added(wh, (loads.load_delivery(wh, delivery), {}))


def apply_feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds, then bring races and runners up to their latest delivered version; returns the changed values."""
    wh, feeds = open_warehouse(spark, folder), _feeds(_t(spark, folder))
    loads.load(wh, *feeds)
    return upkeep.apply_corrections(wh, *feeds)


def merge_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds, then merge the spellings of each course and horse; returns the names merged away."""
    wh, feeds = open_warehouse(spark, folder), _feeds(_t(spark, folder))
    before = wh.version()
    loads.load(wh, *feeds)
    return upkeep.merge_name_variants(wh, before, *feeds)


def withdraw_delivery(spark: SparkSession, folder: str, feed: str = "source1", first_day: str = "2025-03-01", last_day: str = "2025-03-31") -> DataFrame:
    """Load both feeds, then take one feed's files of some days back out; returns the stored rows that this changes."""
    wh, feeds = open_warehouse(spark, folder), _feeds(_t(spark, folder))
    before = wh.version()
    loads.load(wh, *feeds)
    days = F.col("file_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return upkeep.withdraw_lines(wh, before, *feeds, (F.col("feed") == feed) & days)


def runner_entry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every delivered version of each runner's entry to the warehouse's ``entry_history``; returns it."""
    wh, t = open_warehouse(spark, folder), _t(spark, folder)
    wh.replace("entry_history", upkeep.entry_history(t.racecard_feed, t.runner_feed, t.races))
    return wh.table("entry_history")


def migrate_missing_price_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the missing-price texts of stored runners into null; returns the new table."""
    wh = Warehouse.open(spark, scratch_path(spark, "warehouse")).seed(folder, ("runners",))
    return migrations.migrate_missing_price_markers(wh)


def organize_tables_for_lookup(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Write lookup copies of runners (bucketed by race, sorted by horse) and races (by post time).

    Unless given, the number of buckets follows from the size of the runners.
    """
    t = _t(spark, folder)
    buckets = buckets or layout.buckets_for(open_warehouse(spark, folder, ("runners",)).size("runners"))
    database = f"lookup_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    by_race, by_time = f"{database}.runners_by_race", f"{database}.races_by_time"
    layout.write_runners_by_race(t.runners, by_race, buckets)
    layout.write_races_by_time(t.races, by_time, buckets)
    return layout.layout_summary(spark, {by_race: "bucketed by race_id, sorted by horse_id",
                                         by_time: "range-partitioned and sorted by post_time"})


def export_to_relational_store(spark: SparkSession, folder: str, url: str | None = None,
                               properties: dict[str, str] | None = None) -> DataFrame:
    """Load the feeds, then append the newly loaded rows to a relational database in batches of 1,000.

    Without a ``url`` the rows go to an embedded Derby database in the
    shared folder (in-process; fit for one machine, not for a cluster).
    Returns table_name, exported, stored (rows in the database table after).
    """
    properties = properties or {}
    if url is None:
        path = scratch_path(spark, "store")
        url = f"jdbc:derby:{path.removeprefix('file:')};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    wh = open_warehouse(spark, folder)
    before = wh.version()
    loads.load(wh, *_feeds(_t(spark, folder)))
    return export_new_rows(wh, before, url, properties)


def export_new_rows(wh: Warehouse, before: Version, url: str, properties: dict[str, str]) -> DataFrame:
    """Append the rows stored since ``before`` that the database lacks; table_name, exported, stored.

    An export that failed is made up for by the next one from the same
    ``before``, even if nothing has been loaded meanwhile.
    """
    out = []
    for name in STORED_TABLES:
        table = f"loaded_{name}"
        exported = relational.export_rows(wh.rows_since(name, before), url, table, name, properties)
        out.append((name, exported, relational.count_stored(wh.spark, url, table, properties)))
    return wh.spark.createDataFrame(out, "table_name string, exported bigint, stored bigint")
