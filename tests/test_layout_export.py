"""Lookup layout and relational export."""

from pyspark.sql import functions as F

from paddock import jobs
from paddock.sources import layout
from paddock.sources.tables import read_table


def test_runner_lookup_by_race_reads_one_bucket(spark, small):
    runners = read_table(spark, small, "runners")
    name = f"default.runners_by_race_{abs(hash(small)) % 10**6}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    layout.write_runners_by_race(runners, name, 8)
    race = runners.select("race_id").first().race_id
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        lookup = spark.table(name).where(F.col("race_id") == race)
        plan = lookup._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 8" in plan
        assert sorted(map(tuple, lookup.collect())) == sorted(map(tuple, runners.where(F.col("race_id") == race).collect()))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_runner_files_hold_a_filter_of_their_horses(spark):
    # So many horses that Parquet gives up its dictionary of them, which would serve lookups as well.
    runners = spark.range(400_000).select(F.col("id").alias("runner_id"), F.lit("R1").alias("race_id"), F.col("id").alias("horse_id"))
    name = "default.runners_with_filter"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    layout.write_runners_by_race(runners, name, 2)
    try:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in spark.table(name).inputFiles():
            file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
            reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
            columns = {c.getPath().toDotString(): c.getBloomFilterOffset() for c in reader.getFooter().getBlocks().get(0).getColumns()}
            reader.close()
            assert columns["horse_id"] > 0 > columns["race_id"]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_buckets_follow_the_size():
    assert [layout.buckets_for(n) for n in (0, 10**9, 10**12)] == [8, 8, 4096]


def test_races_by_time_files_cover_disjoint_ranges(spark, small):
    races = read_table(spark, small, "races")
    name = f"default.races_by_time_{abs(hash(small)) % 10**6}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    layout.write_races_by_time(races, name, 4)
    try:
        spans = (spark.table(name).groupBy(F.input_file_name().alias("f"))
                 .agg(F.min("post_time").alias("lo"), F.max("post_time").alias("hi")).orderBy("lo").collect())
        assert len(spans) > 1
        assert all(a.hi <= b.lo for a, b in zip(spans, spans[1:]))
        assert spark.table(name).count() == races.count()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_export_job_reports_loaded_rows(spark, small):
    report = {r.table_name: (r.exported, r.stored) for r in jobs.export_to_relational_store(spark, small).collect()}
    assert set(report) == {"courses", "horses", "races", "runners"}
    assert all(exported == stored for exported, stored in report.values())
    assert report["runners"][0] > 0
