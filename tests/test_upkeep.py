"""Work on a loaded warehouse: results match SQL, a second run changes nothing, and readers never see half a change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, rows_of_sql
from paddock import jobs
from paddock.functions.names import normal_form_text
from paddock.operators.staging import stage_racecards, stage_runners
from paddock.plans import loads, upkeep
from paddock.sources.tables import STORED_TABLES, read_table

CASES = {
    "successive_daily_loads": (jobs.successive_daily_loads, loads.SUCCESSIVE_DAILY_LOADS_SQL),
    "apply_feed_corrections": (jobs.apply_feed_corrections, upkeep.APPLY_FEED_CORRECTIONS_SQL),
    "merge_name_variants": (jobs.merge_name_variants, upkeep.MERGE_NAME_VARIANTS_SQL),
    "withdraw_delivery": (jobs.withdraw_delivery, upkeep.WITHDRAW_DELIVERY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), folder, sql)


def contents(wh):
    return {name: sorted(map(tuple, wh.table(name).collect()), key=repr) for name in STORED_TABLES}


def courses(spark, *names):
    return spark.createDataFrame([(k, n) for k, n in enumerate(names, 1)], "course_id long, course_name string")


def test_concurrent_loads_store_every_key_once(spark, small):
    rows = jobs.load_sources_concurrently(spark, small).collect()
    _, expected = rows_of_sql(small, loads.RUNNERS_ADDED_SQL)
    assert sorted((r.race_id, r.cloth_number) for r in rows) == sorted(r[:2] for r in expected)


@pytest.fixture
def loaded(spark, odd):
    wh = jobs.open_warehouse(spark, odd)
    before = wh.version()
    lines = stage_racecards(read_table(spark, odd, "racecard_feed")), stage_runners(read_table(spark, odd, "runner_feed"))
    loads.load(wh, *lines)
    return wh, before, lines


def test_corrections_are_stored_logged_and_final(loaded):
    wh, _, lines = loaded
    ids = {name: sorted(r[0] for r in wh.table(name).collect()) for name in STORED_TABLES}
    changed = upkeep.apply_corrections(wh, *lines).count()
    assert changed == wh.table("value_changes").count() > 0
    assert upkeep.apply_corrections(wh, *lines).count() == 0
    assert {name: sorted(r[0] for r in wh.table(name).collect()) for name in STORED_TABLES} == ids


def test_after_a_merge_no_two_names_share_a_form_and_all_rows_have_one(loaded):
    wh, before, lines = loaded
    facts = {name: wh.table(name).count() for name in ("races", "runners")}
    orphans = lambda: (wh.table("races").join(wh.table("courses"), "course_id", "left_anti").count(),
                       wh.table("runners").join(wh.table("horses"), "horse_id", "left_anti").count())
    lost = orphans()
    assert upkeep.merge_name_variants(wh, before, *lines).count() > 0
    for table in ("courses", "horses"):
        forms = [normal_form_text(r[1]) for r in wh.table(table).collect()]
        assert len(forms) == len(set(forms))
    assert orphans() == lost and {name: wh.table(name).count() for name in facts} == facts
    number = wh.version().number
    assert upkeep.merge_name_variants(wh, before, *lines).count() == 0
    assert wh.version().number == number


def test_after_a_withdrawal_the_tables_are_as_if_the_lines_had_never_come(spark, odd, loaded):
    wh, before, lines = loaded
    withdrawn = (F.col("feed") == "source1") & (F.col("file_day") >= F.lit(dt.date(2025, 3, 1)))
    upkeep.withdraw_lines(wh, before, *lines, withdrawn)
    other = jobs.open_warehouse(spark, odd)
    loads.load(other, *[part.where(~withdrawn) for part in lines])

    def named(w):
        races = w.table("races").join(w.table("courses"), "course_id", "left").select("race_id", "post_time", "course_name")
        runners = w.table("runners").join(w.table("horses"), "horse_id", "left").select("race_id", "cloth_number", "horse_name", "starting_price")
        tables = w.table("courses").select("course_name"), w.table("horses").select("horse_name"), races, runners, w.table("quarantine")
        return [sorted(map(repr, t.collect())) for t in tables]

    assert named(wh) == named(other)
    assert upkeep.withdraw_lines(wh, before, *lines, withdrawn).count() == 0


def test_entry_history_has_a_version_per_state(spark):
    day = lambda n: dt.date(2025, 1, n)
    cards = spark.createDataFrame([("source1", day(1), 1, "R1", "2025-01-09 12:00:00", "Ayr", "soft")],
                                  "feed string, file_day date, seq long, race_id string, post_time string, course_name string, going string")
    lines = [("source1", day(1), 1, "Alder", "2/1", "x"), ("source1", day(2), 1, "ALDER ", "2/1", "x"), ("source2", day(3), 9, "Birch", "9/1", "y"),
             ("source1", day(3), 1, "Alder", "3/1", "x"), ("source1", day(3), 1, "Alder", "3/1", "x"), ("source2", day(4), 1, "Alder", "2/1", "x"),
             ("source1", day(5), 1, "Alder", "N/A", "nan"), ("source2", day(6), 1, "Alder", None, None)]
    runners = spark.createDataFrame([(f, d, s, "R1", h, "1", p, j, None) for f, d, s, h, p, j in lines],
                                    "feed string, file_day date, seq long, race_id string, horse_name string, cloth_number string, "
                                    "starting_price string, jockey string, comment string")
    found = upkeep.entry_history(cards, runners, spark.createDataFrame([], "race_id string")).orderBy("version").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, "Alder", "2/1", "x", day(1), day(3)), (2, "Alder", "3/1", "x", day(3), day(4)),
        (3, "Alder", "2/1", "x", day(4), day(5)), (4, "Alder", None, None, day(5), None)]


def test_corrections_look_up_new_horses_only_for_runners_that_differ(loaded, monkeypatch):
    wh, _, lines = loaded
    kept, real = {}, upkeep.written
    monkeypatch.setattr(upkeep, "written", lambda df, kind: kept.setdefault(kind, real(df, kind)))
    upkeep.apply_corrections(wh, *lines)
    assert 0 < kept["runner-corrections"].count() <= kept["runner-versions"].count() < wh.table("runners").count()


def test_a_withdrawal_finds_added_rows_without_comparing_keys(loaded, monkeypatch):
    wh, before, lines = loaded
    monkeypatch.setattr(upkeep, "unseen", lambda *_: pytest.fail("compared the keys of all stored rows"))
    assert upkeep.withdraw_lines(wh, before, *lines, F.col("feed") == "source1").count() > 0


def test_entry_history_shuffles_lines_once_and_versions_once(spark, small):
    cards, runners, races = (read_table(spark, small, name) for name in ("racecard_feed", "runner_feed", "races"))
    plan = upkeep.entry_history(cards, runners, races)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
