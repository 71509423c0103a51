"""Date parsing rules, and agreement of the driver-side twin with the Spark expression."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casefeed.functions.dates import (
    header_day_text,
    panel_date_text,
    parse_header_day,
    parse_panel_date,
    parse_report_date,
)

CASES = {
    "1/22/20": dt.date(2020, 1, 22),
    "1/22/2020": dt.date(2020, 1, 22),
    "2020-01-22": dt.date(2020, 1, 22),
    "2020-1-2": dt.date(2020, 1, 2),
    "01/02/23": dt.date(2023, 1, 2),
    "1/1/95": dt.date(2095, 1, 1),
    "2/30/20": None,
    "13/1/23": None,
    "notes": None,
    "": None,
    " 1/22/20": None,
    "1/22/20 ": None,
    "1/22/202": None,
    "2/29/24": dt.date(2024, 2, 29),
    "2/29/23": None,
}


def test_report_date_layouts(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_report_date(F.col("s")).alias("d")).collect()}
    assert got == CASES


def test_header_days(spark):
    texts = ["d_2022_02_14", "d_2022_02_30", "d_2022_2_14", "x_2022_02_14", "d_2022_02_14x"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_header_day(F.col("s")).alias("d")).collect()}
    assert got == {t: header_day_text(t) for t in texts}
    assert got["d_2022_02_14"] == dt.date(2022, 2, 14)
    assert got["d_2022_02_30"] is None and got["d_2022_2_14"] is None


_pieces = st.sampled_from(["1", "01", "12", "13", "31", "29", "30", "2020", "20", "0", "/", "-", "_", "d", " ", "x"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_pieces, min_size=1, max_size=7).map("".join), min_size=1, max_size=40))
def test_driver_twin_matches_spark(spark, texts):
    texts = texts + ["d_2021_12_31", "12/31/21", "2021-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_panel_date(F.col("s")).alias("d")).collect()
    for row in got:
        assert row["d"] == panel_date_text(row["s"]), row["s"]
