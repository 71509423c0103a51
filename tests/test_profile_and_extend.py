"""Feed profile and the feed extended from reports against pandas brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd

from casefeed import jobs
from casefeed.functions.dates import panel_date_text

IDS = ["province_state", "country_region", "lat", "lon"]
TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A"}


def _profile(pdf: pd.DataFrame) -> dict:
    days = [c for c in pdf.columns if c not in IDS]
    vals = pdf[days]
    drops = 0
    for row in vals.itertuples(index=False):
        for a, b in zip(row[:-1], row[1:]):
            if not pd.isna(a) and not pd.isna(b) and b < a:
                drops += 1
    country_null = pdf["country_region"].isna() | pdf["country_region"].isin(TOKENS)
    key = pdf[IDS].astype(object).where(pdf[IDS].notna(), "<null>")
    full = pdf.astype(object).where(pdf.notna(), "<null>")
    return {
        "rows": len(pdf),
        "day_columns": len(days),
        "bad_headers": sum(1 for h in days if panel_date_text(h) is None),
        "null_cells": int(vals.isna().sum().sum()),
        "drops": drops,
        "zero_rows": int(((vals == 0) & vals.notna()).all(axis=1).sum()),
        "null_key_rows": int((country_null | pdf["lat"].isna() | pdf["lon"].isna()).sum()),
        "repeated_rows": len(pdf) - len(full.drop_duplicates()),
        "repeated_keys": len(pdf) - len(key.drop_duplicates()),
    }


def test_feed_profile_matches_pandas(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = {r["feed"]: r.asDict() for r in jobs.feed_profile(spark, tables).collect()}
    for name in ("confirmed_wide", "deaths_wide", "recovered_wide", "confirmed_next"):
        expected = _profile(pd.read_parquet(os.path.join(tables, f"{name}.parquet")))
        row = {k: v for k, v in got[name].items() if k != "feed"}
        assert row == expected, name


def test_extend_feed_matches_pandas(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    base = pd.read_parquet(os.path.join(tables, "confirmed_wide.parquet"))
    days = [c for c in base.columns if c not in IDS]
    latest = jobs._latest(spark, tables).toPandas()
    confirmed = latest[latest["feed"] == "confirmed"]
    last = panel_date_text(days[-1])
    top = confirmed["day"].max()
    new_days = [last + dt.timedelta(days=k) for k in range(1, (top - last).days + 1)]
    lookup = {}
    for r in confirmed.itertuples(index=False):
        key = tuple(None if pd.isna(v) else v for v in (r.province_state, r.country_region, r.lat, r.lon))
        lookup[(key, r.day)] = int(r.count)
    got = {r["loc_id"]: r for r in jobs.extend_feed_from_reports(spark, tables).collect()}
    assert len(got) == len(base)
    headers = days + [f"d_{d:%Y_%m_%d}" for d in new_days]
    for i, row in enumerate(base.itertuples(index=False)):
        key = tuple(None if pd.isna(v) else v for v in row[:4])
        expected = [None if pd.isna(v) else int(v) for v in row[4:]] + [lookup.get((key, d)) for d in new_days]
        assert got[i]["counts"] == expected, i
        assert got[i]["headers"] == headers


def test_scan_matches_pandas(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    pdf = pd.read_parquet(os.path.join(tables, "confirmed_wide.parquet"))
    got = {r["row_pos"]: r for r in jobs.scan_wide_feed(spark, tables).collect()}
    assert sorted(got) == list(range(len(pdf)))
    for i, row in enumerate(pdf.itertuples(index=False)):
        r = got[i]
        for name, value in (("province_state", row[0]), ("country_region", row[1])):
            expected = None if value is None or (isinstance(value, float) and pd.isna(value)) or value in TOKENS else value
            assert r[name] == expected
        assert r["counts"] == [None if pd.isna(v) else int(v) for v in row[4:]]


def test_refresh_snapshot_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    published = jobs.refresh_snapshot(spark, tables)
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, jobs.daily_panel(spark, tables).collect()))
