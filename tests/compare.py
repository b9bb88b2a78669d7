"""Helpers that compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("courses", "horses", "races", "runners", "racecard_feed", "runner_feed")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    names, expected = rows_of_sql(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    if not same_multiset(got, expected):
        extra = [r for r in got if r not in expected][:5]
        missing = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")
