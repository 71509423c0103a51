"""The daily panel against a hand-computed fixture and the edge cases of its semantics."""

from __future__ import annotations

import csv
import io

from casefeed.plans.panel import daily_panel
from casefeed.sources.feeds import scan_wide_feed

from fixtures import (
    CSV_IDS,
    GOLDEN_CONFIRMED,
    GOLDEN_DEATHS,
    GOLDEN_PANEL,
    GOLDEN_RECOVERED,
    feed_csv,
    write_text,
)


def _scan(spark, path):
    return scan_wide_feed(spark, path, fmt="csv", id_columns=CSV_IDS)


def _expected_rows():
    out = []
    for rec in csv.DictReader(io.StringIO(GOLDEN_PANEL)):
        def num(v, kind):
            return None if v == "" else kind(v)

        out.append(
            (
                rec["Province/State"],
                num(rec["Country"], str),
                num(rec["latitude"], float),
                num(rec["longitude"], float),
                rec["Date"],
                int(rec["loc_id"]),
                int(rec["Key"]),
                num(rec["Confirmed"], int),
                num(rec["Deaths"], int),
                num(rec["Recovered"], int),
            )
        )
    return out


def _rows(df):
    got = []
    for r in df.orderBy("Key").collect():
        got.append(
            (
                r["Province/State"],
                r["Country"],
                r["latitude"],
                r["longitude"],
                r["Date"].isoformat() if r["Date"] else None,
                r["loc_id"],
                r["Key"],
                r["Confirmed"],
                r["Deaths"],
                r["Recovered"],
            )
        )
    return got


def test_golden_daily_panel(spark, scratch):
    c = _scan(spark, write_text(scratch, "c.csv", GOLDEN_CONFIRMED))
    d = _scan(spark, write_text(scratch, "d.csv", GOLDEN_DEATHS))
    r = _scan(spark, write_text(scratch, "r.csv", GOLDEN_RECOVERED))
    assert _rows(daily_panel(spark, c, d, r)) == _expected_rows()


def _panel(spark, scratch, conf, deaths, rec, headers=("1/30/20", "1/31/20")):
    h = list(headers)
    c = _scan(spark, write_text(scratch, "c.csv", feed_csv(conf, h)))
    d = _scan(spark, write_text(scratch, "d.csv", feed_csv(deaths, h)))
    r = _scan(spark, write_text(scratch, "r.csv", feed_csv(rec, h)))
    return daily_panel(spark, c, d, r).orderBy("Key").collect()


A = ("pa", "Aa", 1.0, 2.0)
B = ("pb", "Bb", 3.0, 4.0)


def test_swapped_deaths_rows_pair_by_position(spark, scratch):
    rows = _panel(spark, scratch, [A + (1, 3), B + (10, 30)], [B + (5, 9), A + (0, 1)], [])
    assert [r["Deaths"] for r in rows] == [5, 4, 0, 1]


def test_surplus_deaths_rows(spark, scratch):
    rows = _panel(spark, scratch, [A + (1, 3)], [A + (0, 1), B + (5, 9)], [])
    extra = rows[2:]
    assert [r["Key"] for r in extra] == [2, 3]
    assert [r["Deaths"] for r in extra] == [5, 9]
    assert all(r["Province/State"] == "Not defined" for r in extra)
    assert all(r["Country"] is None and r["Date"] is None and r["loc_id"] is None for r in extra)
    assert all(r["Confirmed"] is None and r["Recovered"] is None for r in extra)


def test_repeated_recovered_rows_fan_out(spark, scratch):
    rows = _panel(spark, scratch, [A + (1, 3)], [A + (0, 0)], [A + (1, 2), A + (10, 20)])
    assert [r["Confirmed"] for r in rows] == [1, 0, 2, 0]
    assert [r["Recovered"] for r in rows] == [1, 9, -8, 18]
    assert [r["Key"] for r in rows] == [0, 1, 2, 3]


def test_header_order_not_calendar(spark, scratch):
    rows = _panel(spark, scratch, [A + (3, 1)], [A + (0, 0)], [], headers=("1/31/20", "1/30/20"))
    assert [(r["Date"].isoformat(), r["Confirmed"]) for r in rows] == [("2020-01-31", 3), ("2020-01-30", -2)]


def test_other_padding_is_kept(spark, scratch):
    rows = _panel(spark, scratch, [("x", " Aland", 1.0, 1.0, 1, 2)], [("x", " Aland", 1.0, 1.0, 0, 0)], [])
    assert rows[0]["Country"] == " Aland"


def test_missing_tokens(spark, scratch):
    rows = _panel(spark, scratch, [("NA", "Aa", 1.0, 2.0, 1, "N/A")], [A + (0, 0)], [])
    assert rows[0]["Province/State"] == "Not defined"
    assert rows[1]["Confirmed"] is None
