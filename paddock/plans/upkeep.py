"""Keeping a loaded warehouse right and quick: corrections, merged spellings, withdrawn deliveries, entry history, compaction.

Every job here works on what loads have stored and publishes all the tables it
changes in one step.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.conform import feed_rank, file_order, present
from paddock.functions.names import normal_form
from paddock.operators.keys import distinct_names, looked_up, max_id, sent_whole, unseen
from paddock.operators.dedup import first_in_file_order
from paddock.operators.staging import stage_racecards, stage_runners
from paddock.operators.validation import checked_racecards, checked_runners, known_race_ids, passing, rejected_lines
from paddock.plans.loads import load_sql, new_quarantine
from paddock.plans.migrations import STORED_MISSING_PRICE_TEXTS
from paddock.session import written
from paddock.sources.tables import STORED_TABLES
from paddock.sources.warehouse import Change, Version, Warehouse

FILE_BYTES = 256 * 1024 * 1024


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def _latest(lines: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The last delivered values of every key: of the latest day, source1 before source2, then the last line."""
    last = F.max(F.struct("file_day", -feed_rank(), "seq", *values)).alias("last")
    return lines.groupBy(*key).agg(last).select(*key, *[F.col(f"last.{v}").alias(v) for v in values])


# ---- corrections -------------------------------------------------------------------------

def _renamed(rows: DataFrame, old: str, new: str) -> DataFrame:
    """``rows`` with ``renamed``: whether the names differ in more than case, white space or Unicode form."""
    pairs = rows.where(_differs(old, new)).select(old, new).distinct()
    pairs = pairs.where(~normal_form(F.col(old)).eqNullSafe(normal_form(F.col(new))))
    pairs = pairs.select(F.col(old).alias("_old"), F.col(new).alias("_new"), F.lit(True).alias("renamed"))
    match = F.col(old).eqNullSafe(F.col("_old")) & F.col(new).eqNullSafe(F.col("_new"))
    return rows.join(pairs, match, "left").drop("_old", "_new").withColumn("renamed", F.coalesce("renamed", F.lit(False)))


def _price(column: str) -> Column:
    price = F.col(column)
    return F.when(~price.isin(*STORED_MISSING_PRICE_TEXTS), price)


def _log(fixes: DataFrame, table: str, field: str, old: Column, new: Column, changed: Column) -> DataFrame:
    cloth = F.col("cloth_number") if table == "runners" else F.lit(None).cast("int").alias("cloth_number")
    return fixes.where(changed).select(
        F.lit(table).alias("table_name"), "race_id", cloth, F.lit(field).alias("field"), old.alias("old_value"), new.alias("new_value"))


def apply_corrections(wh: Warehouse, staged_cards: DataFrame, staged_runners: DataFrame) -> DataFrame:
    """Bring stored races and runners up to their latest valid delivered line; returns the changed values.

    The changes are also appended to the warehouse's ``value_changes``. Rows
    keep their ids. A table none of whose values change is not rewritten.
    """
    def correct(change: Change) -> DataFrame:
        courses, horses, races, runners = (change.before(name) for name in STORED_TABLES)
        cards = _latest(passing(checked_racecards(staged_cards)), ["race_id"], ["post_time_ts", "course_name"])
        cards = cards.join(courses.withColumnRenamed("course_id", "new_course_id"), "course_name").withColumnRenamed("course_name", "new_course")
        card_fixes = written(
            _renamed(races.join(courses, "course_id", "left").join(cards, "race_id"), "course_name", "new_course")
            .where(F.col("renamed") | _differs("post_time", "post_time_ts")), "race-corrections")

        runs = passing(checked_runners(staged_runners, known_race_ids(staged_cards, races))).withColumnRenamed("cloth_int", "cloth_number")
        runs = _latest(runs.withColumn("new_price", _price("starting_price")), ["race_id", "cloth_number"], ["horse_name", "new_price"])
        runs = runs.withColumnRenamed("horse_name", "new_horse")
        held = runners.select("runner_id", "race_id", "cloth_number", "horse_id", _price("starting_price").alias("old_price"))
        # Horses and corrections are hashed, so that the many runners that meet them are not sorted.
        both = held.join(runs, ["race_id", "cloth_number"]).join(looked_up(horses), "horse_id", "left").drop("horse_id")
        # Most runners are as last delivered, so only the others look up the id of their new horse.
        unlike = written(both.where(_differs("horse_name", "new_horse") | _differs("old_price", "new_price")), "runner-versions")
        new_horses = horses.select(F.col("horse_id").alias("new_horse_id"), F.col("horse_name").alias("new_horse"))
        run_fixes = written(
            _renamed(unlike.join(new_horses, "new_horse"), "horse_name", "new_horse")
            .where(F.col("renamed") | _differs("old_price", "new_price")), "runner-corrections")

        clock = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        log = reduce(DataFrame.unionByName, [
            _log(card_fixes, "races", "post_time", clock("post_time"), clock("post_time_ts"), _differs("post_time", "post_time_ts")),
            _log(card_fixes, "races", "course_name", F.col("course_name"), F.col("new_course"), F.col("renamed")),
            _log(run_fixes, "runners", "horse_name", F.col("horse_name"), F.col("new_horse"), F.col("renamed")),
            _log(run_fixes, "runners", "starting_price", F.col("old_price"), F.col("new_price"), _differs("old_price", "new_price")),
        ]).distinct()
        if not card_fixes.isEmpty():
            fixes = card_fixes.select("race_id", F.col("post_time_ts").alias("_time"), F.when(F.col("renamed"), F.col("new_course_id")).alias("_course")).distinct()
            change.replace("races", races.join(fixes, "race_id", "left").select(
                "race_id", F.coalesce("_time", "post_time").alias("post_time"), F.coalesce("_course", "course_id").alias("course_id")))
        if not run_fixes.isEmpty():
            fixes = run_fixes.select("runner_id", F.when(F.col("renamed"), F.col("new_horse_id")).alias("_horse"),
                                     _differs("old_price", "new_price").alias("_priced"), "new_price").distinct()
            change.replace("runners", runners.join(looked_up(fixes), "runner_id", "left").select(
                "runner_id", "race_id", F.coalesce("_horse", "horse_id").alias("horse_id"), "cloth_number",
                F.when(F.col("_priced"), F.col("new_price")).otherwise(F.col("starting_price")).alias("starting_price")))
        return change.append("value_changes", log)

    return wh.apply(correct)


# ---- merged spellings --------------------------------------------------------------------

def merge_name_variants(wh: Warehouse, before: Version, staged_cards: DataFrame, staged_runners: DataFrame) -> DataFrame:
    """Merge courses, and horses, whose names share a normal form; returns kind, name, kept_name, moved.

    The name that ``before`` already stored under the lowest id stays; among
    names that came later, the one whose first line comes first in file order.
    Races and runners of the others are pointed to it in the same step.
    """
    kinds = (("course", "courses", "races", staged_cards), ("horse", "horses", "runners", staged_runners))

    def merge(change: Change) -> DataFrame:
        told = []
        for kind, dimension, facts, lines in kinds:
            id_col, name_col = f"{kind}_id", f"{kind}_name"
            known = max_id(wh.table(dimension, before), id_col)
            names = change.before(dimension).withColumn("form", normal_form(F.col(name_col)))
            # Few names share their form with another, so only the lines and rows of those are looked at.
            several = names.groupBy("form").agg(F.count("*").alias("n")).where("n > 1").select("form")
            alike = written(names.join(several, "form"), "alike-names")
            first = lines.join(sent_whole(alike.select(name_col)), name_col, "left_semi").groupBy(name_col).agg(F.min(file_order()).alias("line"))
            late = F.col(id_col) > known
            order = F.struct(late.alias("late"), F.when(~late, F.col(id_col)).alias("old_id"), F.when(late, F.col("line")).alias("line"), id_col, name_col)
            kept = alike.join(first, name_col, "left").groupBy("form").agg(F.min(order).alias("kept"))
            merged = written(
                alike.join(kept, "form").where(F.col(id_col) != F.col(f"kept.{id_col}"))
                .select(id_col, name_col, F.col(f"kept.{id_col}").alias("kept_id"), F.col(f"kept.{name_col}").alias("kept_name")), "merged-names")
            rows = change.before(facts)
            new_ids = sent_whole(merged.select(id_col, "kept_id"))
            moved = rows.join(new_ids, id_col, "left_semi").groupBy(id_col).agg(F.count("*").alias("moved"))
            told.append(merged.join(moved, id_col, "left").select(
                F.lit(kind).alias("kind"), F.col(name_col).alias("name"), "kept_name", F.coalesce("moved", F.lit(0).cast("long")).alias("moved")))
            if not merged.isEmpty():
                pointed = rows.join(new_ids, id_col, "left")
                change.replace(facts, pointed.withColumn(id_col, F.coalesce("kept_id", id_col)))
                change.replace(dimension, change.before(dimension).join(merged, id_col, "left_anti"))
        return told[0].unionByName(told[1])

    return wh.apply(merge)


# ---- withdrawn deliveries ----------------------------------------------------------------

def withdraw_lines(wh: Warehouse, before: Version, staged_cards: DataFrame, staged_runners: DataFrame, withdrawn: Column) -> DataFrame:
    """Take delivered lines back out: the tables become what loading the other lines on ``before`` would have stored.

    ``staged_cards`` and ``staged_runners`` are all lines loaded since
    ``before``; ``withdrawn`` says which of them go. Rows that stay keep their
    ids. Returns table_name, item, cloth_number, change (removed, replaced).
    """
    cards, runs = staged_cards.where(~withdrawn), staged_runners.where(~withdrawn)

    def withdraw(change: Change) -> DataFrame:
        old = {name: wh.table(name, before) for name in (*STORED_TABLES, "quarantine")}
        told = []

        def settle(name: str, left: DataFrame, key: list[str], item: str, values: list[str]) -> None:
            """Make the rows in ``left`` those that were added to a table since ``before``."""
            kept = set(before.folders.get(name, [])) <= set(change.base.folders.get(name, []))
            # A table that loads only appended to has its added rows in folders of their own.
            added = wh.rows_since(name, before, change.base) if kept else unseen(change.before(name), old[name], key)
            both = added.join(left.select(*key, *[F.col(v).alias(f"_{v}") for v in values], F.lit(True).alias("_left")), key, "left")
            same = reduce(Column.__and__, [F.col(v).eqNullSafe(F.col(f"_{v}")) for v in values], F.lit(True))
            both = written(both.withColumn("change", F.when(F.col("_left").isNull(), "removed").when(~same, "replaced")), f"withdrawn-{name}")
            changes = both.where("change is not null")
            if not changes.isEmpty():
                rows = both.where("_left").withColumns({v: F.col(f"_{v}") for v in values})
                change.reset(name, before)
                change.append(name, rows)
            cloth = F.col("cloth_number") if name == "runners" else F.lit(None).cast("int").alias("cloth_number")
            told.append(changes.select(F.lit(name).alias("table_name"), F.col(item).alias("item"), cloth, "change"))

        settle("courses", distinct_names(cards, "course_name"), ["course_name"], "course_name", [])
        settle("horses", distinct_names(runs, "horse_name"), ["horse_name"], "horse_name", [])
        checked_cards = checked_racecards(cards)
        first = first_in_file_order(passing(checked_cards).withColumnRenamed("post_time_ts", "post_time"), ["race_id"], ["post_time", "course_name"])
        settle("races", first.join(change.before("courses"), "course_name"), ["race_id"], "race_id", ["post_time", "course_id"])
        checked_runs = checked_runners(runs, known_race_ids(cards, old["races"])).withColumnRenamed("cloth_int", "cloth_number")
        first = first_in_file_order(passing(checked_runs), ["race_id", "cloth_number"], ["horse_name", "starting_price"])
        settle("runners", first.join(change.before("horses"), "horse_name"), ["race_id", "cloth_number"], "race_id", ["horse_id", "starting_price"])
        rejected = rejected_lines(checked_cards, "racecard_feed").unionByName(rejected_lines(checked_runs, "runner_feed"))
        change.reset("quarantine", before)
        change.append("quarantine", new_quarantine(rejected, old["quarantine"]))
        changes = reduce(DataFrame.unionByName, told)
        if changes.isEmpty() and change.counts.get("quarantine") == change.before("quarantine").count() - old["quarantine"].count():
            change.folders = dict(change.base.folders)  # withdrawn before: nothing to publish
        return changes

    return wh.apply(withdraw)


# ---- history of entries ------------------------------------------------------------------

def entry_history(racecard_feed: DataFrame, runner_feed: DataFrame, races: DataFrame) -> DataFrame:
    """Every version of each runner's entry (horse, price, jockey) over its deliveries, with the days it held."""
    key = ["race_id", "cloth_number"]
    lines = stage_runners(runner_feed.withColumn("jockey", present(F.col("jockey"))), "jockey")
    valid = passing(checked_runners(lines, known_race_ids(stage_racecards(racecard_feed), races))).withColumnRenamed("cloth_int", "cloth_number")
    # One shuffle by entry serves the days' last lines and the comparison of each day with the one before.
    days = _latest(valid.withColumn("day", F.col("file_day")).repartition(*key), [*key, "day"], ["horse_name", "starting_price", "jockey"])
    in_order = Window.partitionBy(*key).orderBy("day")
    state = F.struct("horse_name", "starting_price", "jockey")
    changes = days.withColumn("last", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("last")))
    # Only a name that replaces another, with nothing else changed, needs its normal form.
    respelled = F.col("starting_price").eqNullSafe(F.col("last.starting_price")) & F.col("jockey").eqNullSafe(F.col("last.jockey")) & F.col("last").isNotNull()
    forms = [normal_form(F.when(respelled, F.col(name))) for name in ("horse_name", "last.horse_name")]
    starts = changes.where(~respelled | (forms[0] != forms[1]))
    return starts.select(
        *key, F.row_number().over(in_order).alias("version"), "horse_name", "starting_price", "jockey",
        F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"))


# ---- compaction --------------------------------------------------------------------------

def compact_tables(wh: Warehouse, names: tuple[str, ...] = STORED_TABLES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite tables into as few files of about ``file_bytes`` as they need, then remove the folders nobody uses any more.

    Tasks merge whole files, so nothing is shuffled. Each table is published by
    itself: a stopped run leaves the rest as it was. Returns table_name,
    row_count, files_before, files_after.
    """
    told = []
    for name in names:
        before, wanted = wh.files(name), max(1, math.ceil(wh.size(name) / file_bytes))
        if before > wanted:
            wh.replace(name, wh.table(name).coalesce(wanted))
        told.append((name, wh.table(name).count(), before, wh.files(name)))
    wh.remove_unused()
    return wh.spark.createDataFrame(told, "table_name string, row_count long, files_before long, files_after long")


# ---- reference SQL -------------------------------------------------------------------
# The same results in plain SQL, for tests in DuckDB. It lower-cases where the
# library folds case, which is the same for names without letters like the German sharp s.

def _form(name: str) -> str:
    return f"lower(nfc_normalize(trim({name})))"


_STORED_PRICE = "CASE WHEN starting_price NOT IN ('nan', 'None') THEN starting_price END"
APPLY_FEED_CORRECTIONS_SQL = load_sql() + f""",
held_races AS (
    SELECT r.race_id, r.post_time, c.course_name FROM races r LEFT JOIN courses c ON c.course_id = r.course_id
    UNION ALL SELECT race_id, post_time, course_name FROM new_races),
last_cards AS (
    SELECT race_id, post_time_ts, course_name FROM valid_cards
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_day DESC, rnk, seq DESC) = 1),
held_runners AS (
    SELECT r.race_id, r.cloth_number, h.horse_name, {_STORED_PRICE} AS price FROM runners r LEFT JOIN horses h ON h.horse_id = r.horse_id
    UNION ALL SELECT race_id, cloth_number, horse_name, {_STORED_PRICE} FROM new_runners),
last_runs AS (
    SELECT race_id, cloth_int, horse_name, {_STORED_PRICE} AS price FROM ok_runs
    QUALIFY row_number() OVER (PARTITION BY race_id, cloth_int ORDER BY file_day DESC, rnk, seq DESC) = 1),
both_races AS (SELECT h.*, l.post_time_ts, l.course_name AS new_course FROM held_races h JOIN last_cards l ON l.race_id = h.race_id),
both_runners AS (
    SELECT h.*, l.horse_name AS new_horse, l.price AS new_price
    FROM held_runners h JOIN last_runs l ON l.race_id = h.race_id AND l.cloth_int = h.cloth_number)
SELECT 'races' AS table_name, race_id, CAST(NULL AS INTEGER) AS cloth_number, 'post_time' AS field,
       strftime(post_time, '%Y-%m-%d %H:%M:%S') AS old_value, strftime(post_time_ts, '%Y-%m-%d %H:%M:%S') AS new_value
FROM both_races WHERE post_time IS DISTINCT FROM post_time_ts
UNION SELECT 'races', race_id, NULL, 'course_name', course_name, new_course
FROM both_races WHERE {_form('course_name')} IS DISTINCT FROM {_form('new_course')}
UNION SELECT 'runners', race_id, cloth_number, 'horse_name', horse_name, new_horse
FROM both_runners WHERE {_form('horse_name')} IS DISTINCT FROM {_form('new_horse')}
UNION SELECT 'runners', race_id, cloth_number, 'starting_price', price, new_price FROM both_runners WHERE price IS DISTINCT FROM new_price
"""


def _merged_sql(kind: str, dimension: str, lines: str, facts: str) -> str:
    name = f"{kind}_name"
    return f"""
SELECT '{kind}' AS kind, name, kept_name, (SELECT COUNT(*) FROM {facts} f WHERE f.name = told.name) AS moved FROM (
    SELECT name, first_value(name) OVER (PARTITION BY {_form('name')} ORDER BY id NULLS LAST, line) AS kept_name FROM (
        SELECT {kind}_id AS id, {name} AS name, NULL AS line FROM {dimension}
        UNION ALL
        SELECT NULL, {name}, MIN((feed, file_day, seq)) FROM {lines}
        WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT {name} FROM {dimension}) GROUP BY {name})) told
WHERE name <> kept_name"""


MERGE_NAME_VARIANTS_SQL = load_sql() + f""",
held_races AS (
    SELECT c.course_name AS name FROM races r JOIN courses c ON c.course_id = r.course_id UNION ALL SELECT course_name FROM new_races),
held_runners AS (
    SELECT h.horse_name AS name FROM runners r JOIN horses h ON h.horse_id = r.horse_id UNION ALL SELECT horse_name FROM new_runners)
{_merged_sql('course', 'courses', 'cards', 'held_races')} UNION ALL {_merged_sql('horse', 'horses', 'runs', 'held_runners')}
"""


def withdrawn_sql(withdrawn: str) -> str:
    """What changes in the stored tables once the feed lines that ``withdrawn`` selects are taken back out."""
    def part(table: str, columns: str) -> tuple[str, str]:
        return tuple(f"({load_sql(lines)} SELECT {columns} FROM new_{table})" for lines in (None, f"NOT ({withdrawn})"))

    def gone(table: str, name: str) -> str:
        full, left = part(table, name)
        return f"SELECT '{table}' AS table_name, {name} AS item, CAST(NULL AS INTEGER) AS cloth_number, 'removed' AS change FROM {full} ANTI JOIN {left} USING ({name})"

    races, left_races = part("races", "race_id, post_time, course_name")
    runners, left_runners = part("runners", "race_id, cloth_number, horse_name, starting_price")
    return f"""
{gone('courses', 'course_name')} UNION ALL {gone('horses', 'horse_name')}
UNION ALL SELECT 'races', a.race_id, NULL, CASE WHEN b.race_id IS NULL THEN 'removed' ELSE 'replaced' END
FROM {races} a LEFT JOIN {left_races} b ON b.race_id = a.race_id
WHERE b.race_id IS NULL OR a.post_time <> b.post_time OR a.course_name <> b.course_name
UNION ALL SELECT 'runners', a.race_id, a.cloth_number, CASE WHEN b.race_id IS NULL THEN 'removed' ELSE 'replaced' END
FROM {runners} a LEFT JOIN {left_runners} b ON b.race_id = a.race_id AND b.cloth_number = a.cloth_number
WHERE b.race_id IS NULL OR a.horse_name <> b.horse_name OR a.starting_price IS DISTINCT FROM b.starting_price
"""


WITHDRAW_DELIVERY_SQL = withdrawn_sql("feed = 'source1' AND file_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'")
