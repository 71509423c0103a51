"""Publishing round trips, quantile accuracy and forecast accuracy on held-out days."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from casefeed import jobs
from casefeed.plans.panel import daily_panel
from casefeed.plans.series import forecast_new_cases
from casefeed.sources.feeds import scan_wide_feed

from fixtures import CSV_IDS, feed_csv, write_text


def test_csv_rows_of_another_length_than_the_header(spark, scratch):
    header = "Province/State,Country/Region,Lat,Long,1/1/20,1/2/20\n"
    short = write_text(scratch, "short.csv", header + '"p\nq",A,1,2,3\n,B,1,2,3,4\n')
    rows = scan_wide_feed(spark, short, fmt="csv", id_columns=CSV_IDS).df.orderBy("row_pos").collect()
    assert [(r["province_state"], r["counts"]) for r in rows] == [("p\nq", [3, None]), (None, [3, 4])]
    long = write_text(scratch, "long.csv", header + ",A,1,2,3,4,5\n")
    with pytest.raises(Exception, match="more fields than its header"):
        scan_wide_feed(spark, long, fmt="csv", id_columns=CSV_IDS).df.collect()


def test_increment_quantiles_within_rank_tolerance(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = {r["Date"]: r for r in jobs.increment_quantiles(spark, tables).collect()}
    values: dict = {}
    for r in jobs.new_cases_one_feed(spark, tables).filter(F.col("Date").isNotNull() & F.col("new_confirmed").isNotNull()).collect():
        values.setdefault(r["Date"], []).append(r["new_confirmed"])
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[day]
        assert row["n"] == n and row["min_value"] == vals[0] and row["max_value"] == vals[-1]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals.index(row[name])
            hi = n - 1 - vals[::-1].index(row[name])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n, (day, name)


def test_forecast_beats_naive_on_held_out_days(spark, scratch):
    # Invented smooth epidemic curves: exponential growth at different rates.
    days = 60
    headers = [f"d_2022_01_{i + 1:02d}" if i < 31 else f"d_2022_02_{i - 30:02d}" for i in range(days)]
    rates = [0.02, 0.05, 0.08, -0.03]
    rows = []
    for k, rate in enumerate(rates):
        daily = [100 * math.exp(rate * t) for t in range(days)]
        totals, acc = [], 0.0
        for v in daily:
            acc += v
            totals.append(int(round(acc)))
        rows.append((f"p{k}", "X", float(k), 1.0, *totals))
    train_h = headers[:46]
    path = write_text(scratch, "c.csv", feed_csv([r[:4] + r[4:50] for r in rows], train_h))
    feed = scan_wide_feed(spark, path, fmt="csv", id_columns=CSV_IDS)
    fc = {(r["loc_id"], r["horizon"]): r["forecast"] for r in forecast_new_cases(spark, feed, horizon=14).collect()}
    model_err = naive_err = 0.0
    for k, r in enumerate(rows):
        totals = r[4:]
        for h in range(1, 15):
            actual = totals[45 + h] - totals[45 + h - 1]
            model_err += abs(fc[(k, h)] - actual) / actual
            naive_err += abs((totals[45] - totals[44]) - actual) / actual
    assert model_err < naive_err
    assert model_err / (len(rows) * 14) < 0.15


def test_a_gap_before_the_forecast_adds_no_growth(spark, scratch):
    # Invented: strong growth for 40 days, then 80 days without data.
    start = dt.date(2022, 1, 1)
    headers = [f"d_{start + dt.timedelta(days=i):%Y_%m_%d}" for i in range(120)]
    totals = [round(100 * math.exp(0.09 * t)) for t in range(40)]
    feeds = []
    for name, days in (("known", 40), ("gap", 120)):
        path = write_text(scratch, f"{name}.csv", feed_csv([("p", "X", 1.0, 1.0, *totals, *[None] * (days - 40))], headers[:days]))
        feeds.append(scan_wide_feed(spark, path, fmt="csv", id_columns=CSV_IDS))
    known = {r["Date"]: r["forecast"] for r in forecast_new_cases(spark, feeds[0], horizon=94).collect()}
    late = {r["Date"]: r["forecast"] for r in forecast_new_cases(spark, feeds[1], horizon=14).collect()}
    assert len(late) == 14
    for day, value in late.items():
        assert 0 < value <= known[day]
