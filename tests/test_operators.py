"""Operators against brute-force versions on small inputs built here (including odd rows)."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from casefeed.plans.series import isotonic_fit_udf, monotone_repair
from casefeed.sources.feeds import scan_wide_feed

from fixtures import CSV_IDS, feed_csv, write_text


def _brute_zip(conf, deaths):
    c_cells = [(r, i, v) for r, row in enumerate(conf) for i, v in enumerate(row)]
    d_cells = [v for row in deaths for v in row]
    out = {}
    for n in range(max(len(c_cells), len(d_cells))):
        c = c_cells[n] if n < len(c_cells) else None
        out[n] = (c[0] if c else None, c[2] if c else None, d_cells[n] if n < len(d_cells) else None)
    return out


def _isotonic_brute(y):
    # Min-max formula of the isotonic least-squares fit: max over j<=i of min over k>=i of mean(y[j..k]).
    n = len(y)
    return [max(min(sum(y[j:k + 1]) / (k - j + 1) for k in range(i, n)) for j in range(0, i + 1)) for i in range(n)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=1, max_size=12), min_size=1, max_size=6))
def test_isotonic_fit_matches_brute_force(spark, series):
    width = max(len(s) for s in series)
    padded = [s + [None] * (width - len(s)) for s in series]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(padded)], "i long, counts array<bigint>")
    got = {r["i"]: r["fit"] for r in df.select("i", isotonic_fit_udf()(F.col("counts")).alias("fit")).collect()}
    for i, s in enumerate(padded):
        kept = [float(v) for v in s if v is not None]
        assert got[i] == pytest.approx(_isotonic_brute(kept) if kept else [])


def test_monotone_repair_keeps_increasing_series(spark, scratch):
    rows = [("a", "X", 1.0, 1.0, 1, 2, 3, 5), ("b", "X", 1.0, 2.0, 1, 3, 2, 4)]
    f = scan_wide_feed(spark, write_text(scratch, "c.csv", feed_csv(rows, ["1/1/20", "1/2/20", "1/3/20", "1/4/20"])), fmt="csv", id_columns=CSV_IDS)
    got = {(r["loc_id"], r["day_pos"]): r["fitted"] for r in monotone_repair(f).collect()}
    assert [got[(0, i)] for i in range(4)] == [1.0, 2.0, 3.0, 5.0]
    assert [got[(1, i)] for i in range(4)] == [1.0, 2.5, 2.5, 4.0]


def test_scan_header_and_count_checks(spark, scratch):
    bad = write_text(scratch, "bad.csv", "Province/State,Country/Region,Long,1/1/20\nx,Y,1.0,3\n")
    with pytest.raises(ValueError, match="Lat"):
        scan_wide_feed(spark, bad, fmt="csv", id_columns=CSV_IDS)
    nodays = write_text(scratch, "nodays.csv", "Province/State,Country/Region,Lat,Long\nx,Y,1.0,2.0\n")
    with pytest.raises(ValueError, match="no day columns"):
        scan_wide_feed(spark, nodays, fmt="csv", id_columns=CSV_IDS)
    ok = write_text(scratch, "ok.csv", "Province/State,Country/Region,Lat,Long,1/1/20\nx,Y,1.0,2.0,5.0\n")
    assert scan_wide_feed(spark, ok, fmt="csv", id_columns=CSV_IDS).df.head()["counts"] == [5]
    for text in ("5.5", "abc"):
        path = write_text(scratch, f"c{text}.csv", f"Province/State,Country/Region,Lat,Long,1/1/20\nx,Y,1.0,2.0,{text}\n")
        with pytest.raises(Exception, match="count in column"):
            scan_wide_feed(spark, path, fmt="csv", id_columns=CSV_IDS).df.collect()
    empty = write_text(scratch, "empty.csv", "Province/State,Country/Region,Lat,Long,1/1/20\n")
    feed = scan_wide_feed(spark, empty, fmt="csv", id_columns=CSV_IDS)
    assert feed.df.count() == 0 and feed.df.columns == ["row_pos", "province_state", "country_region", "lat", "lon", "counts"]


def test_row_positions_hold_across_files_and_splits(spark, scratch):
    pdf = pd.DataFrame({"province_state": [f"p{i}" for i in range(3000)], "country_region": "X", "lat": 1.0, "lon": 2.0,
                        "d_2022_01_01": range(3000)})
    sdf = spark.createDataFrame(pdf).coalesce(1)
    folder = f"{scratch}/multi.parquet"
    sdf.repartitionByRange(4, "d_2022_01_01").sortWithinPartitions("d_2022_01_01").write.option("parquet.block.size", 4096).parquet(folder)
    feed = scan_wide_feed(spark, folder)
    got = {r["row_pos"]: r["counts"][0] for r in feed.df.collect()}
    assert got == {i: i for i in range(3000)}
