"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from reelstar.operators.reference_sql import reference_sql

LANDING_TABLES = ["media_list", "media_files", "visitor_lines", "run_state"]


def duck_connect(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    return con


def duck_rows(landing_dir: str, name: str, run_ts=None) -> tuple[list[str], list[tuple]]:
    con = duck_connect(landing_dir)
    cur = con.execute(reference_sql(name, run_ts))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, landing_dir: str, name: str, run_ts=None, drop: tuple[str, ...] = ()):
    cols, expected = duck_rows(landing_dir, name, run_ts)
    df = spark_df.drop(*drop)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = norm_rows(df.collect())
    want = norm_rows(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{name}: {sum((got - want).values())} unexpected rows {extra}; "
                             f"{sum((want - got).values())} missing rows {missing}")
