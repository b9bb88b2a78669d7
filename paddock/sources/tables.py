"""Reading the stored tables and the raw feed tables from a folder of Parquet files.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads
are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORED_TABLES = ("courses", "horses", "races", "runners")
FEED_TABLES = ("racecard_feed", "runner_feed")

COURSES = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("course_name", T.StringType()),
])
HORSES = T.StructType([
    T.StructField("horse_id", T.LongType()),
    T.StructField("horse_name", T.StringType()),
])
RACES = T.StructType([
    T.StructField("race_id", T.StringType()),
    T.StructField("post_time", T.TimestampNTZType()),
    T.StructField("course_id", T.LongType()),
])
RUNNERS = T.StructType([
    T.StructField("runner_id", T.LongType()),
    T.StructField("race_id", T.StringType()),
    T.StructField("horse_id", T.LongType()),
    T.StructField("cloth_number", T.IntegerType()),
    T.StructField("starting_price", T.StringType()),
])
RACECARD_FEED = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_day", T.DateType()),
    T.StructField("seq", T.LongType()),
    T.StructField("race_id", T.StringType()),
    T.StructField("post_time", T.StringType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("going", T.StringType()),
])
RUNNER_FEED = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_day", T.DateType()),
    T.StructField("seq", T.LongType()),
    T.StructField("race_id", T.StringType()),
    T.StructField("horse_name", T.StringType()),
    T.StructField("cloth_number", T.StringType()),
    T.StructField("starting_price", T.StringType()),
    T.StructField("jockey", T.StringType()),
    T.StructField("comment", T.StringType()),
])

SCHEMAS = {
    "courses": COURSES,
    "horses": HORSES,
    "races": RACES,
    "runners": RUNNERS,
    "racecard_feed": RACECARD_FEED,
    "runner_feed": RUNNER_FEED,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One Parquet dataset with the columns of ``schema``, in that order and with those types."""
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, with its columns in the documented order and types."""
    return read_dataset(spark, table_path(folder, name), SCHEMAS[name])


class Tables:
    """The six tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
