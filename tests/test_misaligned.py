"""Invented feeds where deaths is reordered and shorter and the later snapshot drops and moves days."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from casefeed import jobs
from casefeed.plans.panel import DAILY_PANEL_SQL, ZIP_BY_POSITION_SQL
from casefeed.plans.quality import ALIGNMENT_CHECK_SQL, HEADER_CHANGES_SQL


def _write(folder: str, name: str, days: list[str], rows: list[tuple]) -> None:
    frame = pd.DataFrame(rows, columns=["province_state", "country_region", "lat", "lon", *days])
    frame.astype({d: "Int64" for d in days}).to_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def feeds(scratch):
    days = ["d_2022_03_01", "d_2022_03_02", "d_2022_03_03"]
    a = ("a", "X", 1.0, 2.0)
    b = (None, "Y", 3.0, None)
    c = ("c", " Azerbaijan", 5.0, 6.0)
    _write(scratch, "confirmed_wide", days, [a + (1, 3, 2), b + (4, 5, 9), c + (0, 0, 1), a + (7, 8, 9)])
    _write(scratch, "deaths_wide", days, [b + (1, 1, 2), a + (0, 1, 1), c + (0, 0, 0)])
    _write(scratch, "recovered_wide", days, [("c", "Azerbaijan", 5.0, 6.0, 0, 1, 1), a + (1, 2, 3), a + (0, 0, 1)])
    later = ["d_2022_03_02", "d_2022_03_01", "d_2022_03_04"]
    _write(scratch, "confirmed_next", later, [c + (0, 0, 2), a + (3, 1, 4), ("d", "W", 0.0, 0.0, 1, 1, 1), a + (8, 7, 10)])
    pd.DataFrame(
        {
            "report_id": pd.Series([], dtype="int64"), "feed": [], "province_state": [], "country_region": [],
            "lat": pd.Series([], dtype="float64"), "lon": pd.Series([], dtype="float64"), "report_date": [],
            "count_text": [], "received_at": pd.Series([], dtype="datetime64[us, UTC]"),
        }
    ).to_parquet(os.path.join(scratch, "feed_reports.parquet"))
    return scratch


def test_misalignment_is_reported(spark, feeds):
    rows = {r["row_pos"]: r for r in jobs.alignment_check(spark, feeds).collect()}
    assert [rows[i]["same_location"] for i in range(4)] == [False, False, True, False]
    assert rows[3]["death_present"] is False
    changes = {r["header"]: r["status"] for r in jobs.header_changes(spark, feeds).collect()}
    assert changes == {"d_2022_03_01": "kept", "d_2022_03_02": "kept", "d_2022_03_03": "removed", "d_2022_03_04": "added"}
