"""What a later session finds, and input that only looks valid."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.functions.conform import CLOTH_PATTERN, POST_TIME_PATTERN
from paddock.plans.stored_reports import courses_without_races


@pytest.fixture
def root(tmp_path):
    return f"file://{tmp_path}/warehouse-{uuid.uuid4().hex[:6]}"


def test_a_line_break_at_the_end_makes_a_value_unusable(spark):
    row = spark.createDataFrame([("7\n", "2024-01-01 12:00:00\n")], "cloth string, clock string")
    assert row.select(F.col("cloth").rlike(CLOTH_PATTERN), F.col("clock").rlike(POST_TIME_PATTERN)).first()[:] == (False, False)


def test_courses_without_races(spark):
    courses = spark.createDataFrame([(1, "a"), (2, "b")], "course_id long, course_name string")
    races = spark.createDataFrame([("1", 1), ("2", 1)], "race_id string, course_id long")
    assert [tuple(r) for r in courses_without_races(courses, races).collect()] == [(2, "b")]
