"""Streaming jobs: restart safety, agreement with the batch result, batching independence."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from casefeed import jobs

from compare import _norm


def _split_log(data_dir: str, scratch: str, parts: int) -> str:
    """Copy the small report log into `parts` files, in log order, inside a fresh folder."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "feed_reports.parquet"))
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


LATEST = ["province_state", "country_region", "lat", "lon", "feed", "day", "count", "report_id", "received_at", "n_versions"]


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    os.rename(_split_log(data_dir, scratch, 3), os.path.join(tables, "feed_reports.parquet"))
    single = os.path.join(data_dir, "sf0.001")
    for job in (jobs.report_ingest, jobs.latest_reports, jobs.latest_reports_watermarked):
        got = job(spark, tables)
        assert _rows(got, got.columns) == _rows(job(spark, single), got.columns)


def _stop(*_):
    raise RuntimeError("made up: the job is ended between writing and switching")
