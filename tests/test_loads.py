"""Load jobs: results match SQL, reruns add nothing, stored rows never change, stops are recoverable."""

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from paddock import jobs
from paddock.operators import audits
from paddock.operators.staging import stage_racecards, stage_runners
from paddock.plans import loads
from paddock.sources.tables import read_table

CASES = {
    "upsert_courses": (jobs.upsert_courses, loads.UPSERT_COURSES_SQL),
    "upsert_horses": (jobs.upsert_horses, loads.UPSERT_HORSES_SQL),
    "assign_surrogate_ids": (jobs.assign_surrogate_ids, loads.ASSIGN_SURROGATE_IDS_SQL),
    "insert_races": (jobs.insert_races, loads.INSERT_RACES_SQL),
    "insert_runners": (jobs.insert_runners, loads.INSERT_RUNNERS_SQL),
    "incremental_reload": (jobs.incremental_reload, loads.INCREMENTAL_RELOAD_SQL),
    "load_csv_source": (jobs.load_csv_source, loads.LOAD_CSV_SOURCE_SQL),
    "load_jsonl_source": (jobs.load_jsonl_source, loads.LOAD_JSONL_SOURCE_SQL),
    "resume_after_stop": (jobs.resume_after_stop, loads.RESUME_AFTER_STOP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), folder, sql)


def _feeds(spark, folder):
    return (stage_racecards(read_table(spark, folder, "racecard_feed")),
            stage_runners(read_table(spark, folder, "runner_feed")))


def _snapshot(wh):
    return {name: sorted(map(tuple, wh.table(name).collect()), key=repr)
            for name in ("courses", "horses", "races", "runners")}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_second_run_inserts_nothing_and_keeps_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    wh = jobs.open_warehouse(spark, folder)
    before = _snapshot(wh)
    cards, runners = _feeds(spark, folder)
    first = loads.load(wh, cards, runners)
    assert first.counts["races"] > 0 and first.counts["runners"] > 0
    after = _snapshot(wh)
    for name, rows in before.items():
        assert set(rows) <= set(after[name]), f"stored {name} rows changed"
    again = loads.load(wh, cards, runners)
    assert again.counts == {name: 0 for name in loads.LOAD_ORDER}
    assert _snapshot(wh) == after


@pytest.mark.parametrize("which", ["small", "odd"])
def test_loaded_tables_pass_every_audit(spark, request, which):
    folder = request.getfixturevalue(which)
    wh = jobs.open_warehouse(spark, folder)
    cards, runners = _feeds(spark, folder)
    loads.load(wh, cards, runners)
    tables = {name: wh.table(name) for name in ("courses", "horses", "races", "runners")}
    assert all(r.nulls == 0 for r in audits.audit_not_null(tables).collect())
    assert all(r.violations == 0 for r in audits.audit_unique_keys(tables).collect())
    # Stored runners may name races that are not stored (a load may even supply them);
    # new rows must add no orphan.
    base = {r.constraint_name: r.violations for r in audits.audit_foreign_keys(
        {name: read_table(spark, folder, name) for name in tables}).collect()}
    now = {r.constraint_name: r.violations for r in audits.audit_foreign_keys(tables).collect()}
    assert all(now[name] <= base[name] for name in base)


def test_new_ids_are_above_stored_and_stable_across_partitioning(spark, small):
    horses = read_table(spark, small, "horses")
    top = horses.agg(F.max("horse_id")).first()[0]
    a = jobs.assign_surrogate_ids(spark, small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.assign_surrogate_ids(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ids = [r.horse_id for r in a]
    assert len(ids) == len(set(ids)) and min(ids) > top
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.fixture(scope="module")
def uninterrupted(spark, small):
    return {r.table_name: (r.row_count, r.natural_keys)
            for r in jobs.resume_after_stop(spark, small, stop_after="never").collect()}


@pytest.mark.parametrize("stop_after", loads.LOAD_ORDER)
def test_stopped_load_finishes_on_rerun(spark, small, uninterrupted, stop_after):
    done = uninterrupted
    resumed = {r.table_name: (r.row_count, r.natural_keys)
               for r in jobs.resume_after_stop(spark, small, stop_after=stop_after).collect()}
    assert resumed == done
    assert all(rows == keys for rows, keys in done.values())


def test_failed_check_writes_nothing(spark, odd, monkeypatch):
    wh = jobs.open_warehouse(spark, odd)
    before = wh.row_counts()
    cards, runners = _feeds(spark, odd)
    real = loads.new_dimension_rows

    def lose_new_horses(candidates, stored, name_col, id_col):
        rows = real(candidates, stored, name_col, id_col)
        return rows.limit(0) if name_col == "horse_name" else rows

    # Simulates a defect that loses the new horses: runners naming them have no horse id.
    monkeypatch.setattr(loads, "new_dimension_rows", lose_new_horses)
    with pytest.raises(loads.LoadCheckFailed):
        loads.load(wh, cards, runners)
    assert wh.row_counts() == before


def _kept_warehouse(monkeypatch):
    """The list that receives each warehouse a job opens, so that a test can look into it."""
    opened, real = [], jobs.open_warehouse
    monkeypatch.setattr(jobs, "open_warehouse", lambda *args: opened.append(real(*args)) or opened[-1])
    return opened


def test_inserted_runners_have_their_races(spark, small, monkeypatch):
    opened = _kept_warehouse(monkeypatch)
    orphans = lambda runners, races: runners.join(races, "race_id", "left_anti").count()
    before = orphans(read_table(spark, small, "runners"), read_table(spark, small, "races"))
    assert jobs.insert_runners(spark, small).count() > 0
    assert orphans(opened[0].table("runners"), opened[0].table("races")) <= before


def test_rejected_lines_are_quarantined(spark, odd, monkeypatch):
    opened = _kept_warehouse(monkeypatch)
    rules = jobs.validate_feeds(spark, odd)
    kept = opened[0].table("quarantine").select("feed_table", "feed", "file_day", "seq").distinct()
    assert kept.count() == rules.drop("rule").distinct().count() > 0


def test_new_courses_need_no_stored_runners(spark, small, monkeypatch):
    opened = _kept_warehouse(monkeypatch)
    jobs.upsert_courses(spark, small)
    assert opened[0].row_counts(("horses", "races", "runners")) == {"horses": 0, "races": 0, "runners": 0}
