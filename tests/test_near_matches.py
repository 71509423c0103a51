"""Near-coordinate suggestions on invented feeds with pairs on both sides of grid-cell boundaries."""

from __future__ import annotations

import os

import pandas as pd

from casefeed import jobs
from casefeed.plans.quality import NEAR_COORDINATE_MATCHES_SQL

from compare import assert_same, duck_rows, spark_rows

DAYS = ["d_2022_03_01", "d_2022_03_02"]


def _write(folder: str, name: str, rows: list[tuple]) -> None:
    frame = pd.DataFrame(rows, columns=["province_state", "country_region", "lat", "lon", *DAYS])
    frame.astype({d: "Int64" for d in DAYS}).to_parquet(os.path.join(folder, f"{name}.parquet"))


def test_near_matches_equal_brute_force(spark, scratch):
    # Invented locations: confirmed points, and recovered points slightly off them.
    confirmed = [
        ("a", "X", 10.0, 20.0, 1, 2),
        ("a", "X", 10.0019, 20.0, 1, 2),
        (None, "Y", -5.0, -7.0, 1, 2),
        ("b", None, 0.0, 0.0, 1, 2),
        ("c", "Z", 1.0, None, 1, 2),
        ("a", "X", 10.0005, 20.0005, 1, 2),
    ]
    recovered = [
        ("a", "X", 10.0001, 20.0, 1, 2),      # near rows 0 and 5, and 1 is 0.0018 away
        ("a", "X", 10.0021, 20.0, 1, 2),      # across a cell edge from row 1, 0.0002 away
        ("NA", "Y", -5.0009, -6.9991, 1, 2),  # province token cleans to the same name as null
        ("b", None, 0.001, -0.001, 1, 2),     # exactly at the tolerance
        ("b", None, 0.0011, 0.0, 1, 2),       # just beyond it
        ("c", "Z", 1.0, 0.0, 1, 2),           # confirmed side has no longitude
        ("a", "X", 10.0, 20.0, 1, 2),         # exact match: not a candidate
    ]
    _write(scratch, "confirmed_wide", confirmed)
    _write(scratch, "recovered_wide", recovered)
    for name in ("deaths_wide", "confirmed_next"):
        _write(scratch, name, confirmed)
    pd.DataFrame(
        {
            "report_id": pd.Series([], dtype="int64"), "feed": [], "province_state": [], "country_region": [],
            "lat": pd.Series([], dtype="float64"), "lon": pd.Series([], dtype="float64"), "report_date": [],
            "count_text": [], "received_at": pd.Series([], dtype="datetime64[us, UTC]"),
        }
    ).to_parquet(os.path.join(scratch, "feed_reports.parquet"))
    got = spark_rows(jobs.near_coordinate_matches(spark, scratch))
    assert {(r[0], r[1]) for r in got[1]} >= {(0, 0), (0, 5), (1, 1), (2, 2)}
    assert_same(got, duck_rows(scratch, NEAR_COORDINATE_MATCHES_SQL), "near_coordinate_matches")
