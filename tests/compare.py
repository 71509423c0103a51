"""Helpers to compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("confirmed_wide", "deaths_wide", "recovered_wide", "confirmed_next", "feed_reports")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(spark_result, duck_result, name: str):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (name, s_cols, d_cols)
    s, d = Counter(s_rows), Counter(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(f"{name}: {len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; sql only {only_d}")
