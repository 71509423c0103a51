"""Joins of whole series never gather a feed on the driver, however small its files make it look."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from casefeed import jobs

# Jobs that return the joined rows themselves.
RETURNED = [
    "daily_panel",
    "panel_checksums",
    "weekly_location_totals",
    "country_daily_totals",
    "snapshot_changes",
    "recovered_join",
    "active_cases",
    "cumulative_panel",
    "reports_vs_snapshot",
]
# Jobs that hand the joined rows to a writer: the writer's module and name.
WRITTEN = {
    "csv_export": (jobs.W, "csv_export"),
    "daily_panel_json": (jobs.W, "write_json_lines"),
    "refresh_snapshot": (jobs.W, "refresh_snapshot"),
    "incremental_panel": (jobs.V, "refresh_panel"),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    # Invented feeds: 3 locations, 3 days, one report.
    folder = str(tmp_path_factory.mktemp("feeds"))
    days = [f"d_2022_03_0{d}" for d in range(1, 4)]
    rows = [(None, "Aland", 1.0, 2.0, 1, 2, 4), ("North", "Borea", 3.0, 4.0, 0, 5, 5), ("East", "Borea", 5.0, 6.0, 2, 0, 0)]
    for name in ("confirmed_wide", "deaths_wide", "recovered_wide", "confirmed_next"):
        feed = pd.DataFrame(rows, columns=["province_state", "country_region", "lat", "lon", *days])
        feed.to_parquet(os.path.join(folder, f"{name}.parquet"))
    pd.DataFrame(
        {
            "report_id": [1], "feed": ["confirmed"], "province_state": ["North"], "country_region": ["Borea"], "lat": [3.0],
            "lon": [4.0], "report_date": ["2022-03-03"], "count_text": ["6"], "received_at": [pd.Timestamp("2022-03-04", tz="UTC")],
        }
    ).astype({"received_at": "datetime64[us, UTC]"}).to_parquet(os.path.join(folder, "feed_reports.parquet"))
    return folder


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def broadcast_joins(df) -> list[str]:
    """Broadcast joins of a plan, but for the totals of numbering blocks: one row per million rows."""
    return [line for line in plan(df) if "BroadcastHashJoin" in line and "[_blk#" not in line]


@pytest.mark.parametrize("job", RETURNED)
def test_returned_rows_are_joined_without_broadcast(spark, tables, job):
    df = getattr(jobs, job)(spark, tables)
    assert any("Join" in line for line in plan(df))
    assert broadcast_joins(df) == []


@pytest.mark.parametrize("job", WRITTEN)
def test_written_rows_are_joined_without_broadcast(spark, tables, monkeypatch, job):
    module, name = WRITTEN[job]
    write, found = getattr(module, name), []

    def spy(rows, *rest):
        found.append(broadcast_joins(rows))
        return write(rows, *rest)

    monkeypatch.setattr(module, name, spy)
    getattr(jobs, job)(spark, tables)
    assert found and not any(found)


def test_zero_resets_build_each_series_once(spark, tables):
    df = jobs.zero_resets(spark, tables)
    assert [tuple(r) for r in df.collect()] == [(2, 1, 2, True)]
    # A filter at the scan would build the array of all days anew for each day.
    assert not [line for line in plan(df) if "Filter" in line and "array(" in line]
