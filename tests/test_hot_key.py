"""A recovered feed where one location repeats on a third of its rows: the panel still equals the reference SQL."""

from __future__ import annotations

import os
import random

import pandas as pd

from casefeed import jobs
from casefeed.plans.panel import DAILY_PANEL_SQL

from compare import assert_same, duck_rows, spark_rows


def _feeds(folder: str) -> None:
    # Invented feeds: 6 locations, 5 days; the recovered feed repeats location 2 ten times.
    rng = random.Random(11)
    days = [f"d_2022_03_{d:02d}" for d in range(1, 6)]
    locations = [(f"p{i}" if i % 3 else None, f"C{i % 2}", float(i), None if i == 4 else float(-i)) for i in range(6)]

    def frame(rows):
        return pd.DataFrame(rows, columns=["province_state", "country_region", "lat", "lon", *days]).astype(
            {d: "Int64" for d in days}
        )

    def series():
        out, total = [], 0
        for _ in days:
            total += rng.randint(0, 5)
            out.append(None if rng.random() < 0.1 else total)
        return out

    frame([loc + tuple(series()) for loc in locations]).to_parquet(os.path.join(folder, "confirmed_wide.parquet"))
    frame([loc + tuple(series()) for loc in locations]).to_parquet(os.path.join(folder, "deaths_wide.parquet"))
    rec = [loc + tuple(series()) for loc in locations]
    rec += [locations[2] + tuple(series()) for _ in range(9)]
    rng.shuffle(rec)
    frame(rec).to_parquet(os.path.join(folder, "recovered_wide.parquet"))
    frame([loc + tuple(series()) for loc in locations]).to_parquet(os.path.join(folder, "confirmed_next.parquet"))


def test_panel_with_a_hot_recovered_location(spark, scratch):
    _feeds(scratch)
    pd.DataFrame(
        {
            "report_id": pd.Series([], dtype="int64"), "feed": [], "province_state": [], "country_region": [],
            "lat": pd.Series([], dtype="float64"), "lon": pd.Series([], dtype="float64"), "report_date": [],
            "count_text": [], "received_at": pd.Series([], dtype="datetime64[us, UTC]"),
        }
    ).to_parquet(os.path.join(scratch, "feed_reports.parquet"))
    got = spark_rows(jobs.daily_panel(spark, scratch))
    assert len(got[1]) == 6 * 5 + 9 * 5
    assert_same(got, duck_rows(scratch, DAILY_PANEL_SQL), "daily_panel")
