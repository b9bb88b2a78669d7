"""Feed lines as Structured Streaming sources: validating, loading and counting as lines arrive.

The two feed tables arrive as streams of files in file order. Each
micro-batch is handled in ``foreachBatch`` by the same set-based steps as a
batch load, against tables that hold everything earlier batches committed:

* every micro-batch step is idempotent (new rows are found by anti-joins on
  natural keys or line positions), so a batch that is replayed after a
  failure, or a query restarted from its checkpoint, adds nothing twice;
* a runner line whose race is neither stored nor on a valid racecard line
  seen so far is held in ``pending_runners`` and retried with every later
  batch; lines still held when the streams end break the unknown-race rule;
* the streaming checkpoint (offsets and commits) lives in the session's
  shared folder, so a restarted query resumes after its last committed batch.

Because the files arrive in file order, the first valid line a stream meets
for a key is also the first in file order, and the final tables equal those
of one batch load over the same lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.dedup import first_in_file_order
from paddock.operators.staging import stage_racecards, stage_runners
from paddock.operators.validation import (
    broken_rules,
    checked_fields,
    checked_racecards,
    checked_runners,
    known_race_ids,
    passing,
    rejected_lines,
    unknown_race_ids,
)
from paddock.plans import loads, stored_reports
from paddock.session import scratch_path
from paddock.sources.tables import RACECARD_FEED, RUNNER_FEED
from paddock.sources.warehouse import Change, Warehouse

# Fields of the two feeds on one stream; a line fills those of its own feed table.
ENVELOPE = ("feed_table", "feed", "file_day", "seq", "race_id", "post_time", "course_name",
            "horse_name", "cloth_number", "starting_price")


def read_feed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of one feed table's lines from the Parquet files landing in ``folder``, oldest first."""
    schema = RACECARD_FEED if table == "racecard_feed" else RUNNER_FEED
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def envelope(lines: DataFrame, table: str) -> DataFrame:
    """Put one feed table's lines on the common envelope (absent fields null)."""
    present = set(lines.columns)
    cols = [F.lit(table).alias("feed_table")]
    cols += [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in ENVELOPE[1:]]
    return lines.select(*cols)


def feed_stream(cards: DataFrame, runners: DataFrame) -> DataFrame:
    """Both feed streams as one stream of envelope rows."""
    return envelope(cards, "racecard_feed").unionByName(envelope(runners, "runner_feed"))


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    cards = stage_racecards(batch.where(F.col("feed_table") == "racecard_feed"))
    runners = stage_runners(batch.where(F.col("feed_table") == "runner_feed"))
    return cards, runners


def _runner_lines(wh: Warehouse, fresh: DataFrame, batch_id: int) -> DataFrame:
    """Held runner lines plus this batch's, each tagged with the batch it arrived in.

    Held lines that arrived in this same batch come from an earlier attempt
    of it and are left out, so a replayed batch does not hold its lines twice.
    """
    held = wh.table("pending_runners").where(F.col("batch_id") != batch_id)
    return held.unionByName(fresh.withColumn("batch_id", F.lit(batch_id).cast("long")))


def _hold(wh: Warehouse, waiting: DataFrame) -> None:
    wh.replace("pending_runners", waiting)


def _split_known(runners: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines that can be judged now, lines whose race id is not known yet)."""
    unknown = unknown_race_ids(runners, known)
    return runners.join(unknown, "race_id", "left_anti"), runners.join(unknown, "race_id", "left_semi")


def _each_batch(wh: Warehouse, handle):
    """A foreachBatch function running ``handle`` against the warehouse in the micro-batch's own session."""
    def run(batch: DataFrame, batch_id: int) -> None:
        handle(wh.in_session(batch.sparkSession), batch, batch_id)
    return run


# ---- loading -------------------------------------------------------------------------

def load_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Load one micro-batch of envelope rows; hold back runner lines of races not known yet.

    Every step of the load goes through the lines. They are typed once and kept
    on the executors' disks until the batch is done, so its files aren't read again.
    """
    cards, fresh = _split(batch)
    cards, runners = kept = [lines.persist(StorageLevel.DISK_ONLY) for lines in (cards, _runner_lines(wh, fresh, batch_id))]
    try:
        ready, waiting = _split_known(runners, known_race_ids(cards, wh.table("races")))
        loads.load(wh, cards, ready.drop("batch_id"), horse_names=runners, races_known=True)
        _hold(wh, waiting)
    finally:
        for lines in kept:
            lines.unpersist()


def finish_load(wh: Warehouse) -> None:
    """After the streams end: quarantine held runner lines, which now break the unknown-race rule."""
    held = wh.table("pending_runners")
    empty_cards = stage_racecards(wh.spark.createDataFrame([], RACECARD_FEED))
    loads.load(wh, empty_cards, held.drop("batch_id"), steps={"quarantine"}, quarantine_of=("runner_feed",))
    _hold(wh, held.limit(0))


def start_feed_load(wh: Warehouse, stream: DataFrame, checkpoint: str) -> StreamingQuery:
    """Run the load over everything available in the stream, then stop (restartable from ``checkpoint``)."""
    return (
        stream.writeStream.foreachBatch(_each_batch(wh, load_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_feed_load(wh: Warehouse, stream: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Load the whole stream, settle held lines, and return table_name, row_count after loading."""
    checkpoint = checkpoint or scratch_path(wh.spark, "stream-checkpoint")
    start_feed_load(wh, stream, checkpoint).awaitTermination()
    finish_load(wh)
    names = ("courses", "horses", "races", "runners", "quarantine")
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- validating ----------------------------------------------------------------------

def validate_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Quarantine the lines of one micro-batch that break a rule; hold runner lines of unknown races.

    ``counted_races`` collects the race ids known so far: stored ones and
    those on valid racecard lines of earlier batches. All of a batch is
    published in one step.
    """
    cards, fresh = _split(batch)
    runners = _runner_lines(wh, fresh, batch_id)
    checked_cards = checked_racecards(cards)

    def validate(change: Change) -> None:
        counted = change.before("counted_races").select("race_id")
        new_ids = passing(checked_cards).select("race_id").distinct().join(counted, "race_id", "left_anti")
        change.append("counted_races", new_ids.withColumn("post_time", F.lit(None).cast("timestamp_ntz")))
        ready, waiting = _split_known(runners, change.after("counted_races"))
        rejected = rejected_lines(checked_cards, "racecard_feed").unionByName(rejected_lines(checked_fields(ready), "runner_feed"))
        change.append("quarantine", loads.new_quarantine(rejected, change.before("quarantine")))
        change.replace("pending_runners", waiting)

    wh.apply(validate)


def finish_validation(wh: Warehouse) -> None:
    held = wh.table("pending_runners")
    known = wh.table("counted_races").select("race_id")
    rejected = rejected_lines(checked_runners(held.drop("batch_id"), known), "runner_feed")
    wh.append("quarantine", loads.new_quarantine(rejected, wh.table("quarantine")))
    _hold(wh, held.limit(0))


def _count_stored(wh: Warehouse) -> None:
    """Note the stored races that aren't noted yet; a restart finds them all and adds none."""
    counted = wh.table("counted_races").select("race_id")
    wh.append("counted_races", wh.table("races").select("race_id", "post_time").join(counted, "race_id", "left_anti"))


def run_validation(wh: Warehouse, stream: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Validate the whole stream; returns feed_table, feed, file_day, seq, rule for every broken rule."""
    checkpoint = checkpoint or scratch_path(wh.spark, "stream-checkpoint")
    _count_stored(wh)
    (stream.writeStream.foreachBatch(_each_batch(wh, validate_batch))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    finish_validation(wh)
    return broken_rules(wh.table("quarantine"))


# ---- counting races per hour ------------------------------------------------------------

def count_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Count each race id not counted yet at its first valid line's post time, then refresh the hourly counts.

    The hourly counts are recomputed from ``counted_races`` and published
    together with it, so a batch replayed after a failure cannot count a race
    twice or miss it.
    """
    cards, _ = _split(batch)
    valid = passing(checked_racecards(cards)).withColumnRenamed("post_time_ts", "post_time")
    first = first_in_file_order(valid, ["race_id"], ["post_time"])

    def count(change: Change) -> None:
        change.append("counted_races", first.join(change.before("counted_races").select("race_id"), "race_id", "left_anti"))
        change.replace("hourly_counts", stored_reports.races_per_hour(change.after("counted_races")))

    wh.apply(count)


def run_hourly_counts(wh: Warehouse, stream: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Seed the counts with the stored races, follow the whole stream, return the counts by date and hour."""
    checkpoint = checkpoint or scratch_path(wh.spark, "stream-checkpoint")
    _count_stored(wh)
    wh.replace("hourly_counts", stored_reports.races_per_hour(wh.table("counted_races")))
    (stream.writeStream.foreachBatch(_each_batch(wh, count_batch))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return wh.table("hourly_counts").orderBy("race_date", "race_hour")
