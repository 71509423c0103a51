"""The place registry equals a brute-force grouping of all pairs of rows."""

from __future__ import annotations

import os

import pytest

from casefeed import jobs
from casefeed.functions.cleaning import COUNTRY_FIXES, MISSING_TOKENS, UNDEFINED_PROVINCE
from casefeed.plans.places import place_registry
from casefeed.sources.feeds import scan_table


def _expected(feeds):
    rows = []
    for name, feed in feeds.items():
        for r in sorted(feed.df.drop("counts").collect(), key=lambda r: r["row_pos"]):
            province, country = (None if v in MISSING_TOKENS else v for v in (r["province_state"], r["country_region"]))
            country = COUNTRY_FIXES.get(country, country)
            names = tuple(v if v is None else v.lower().strip(" \t\n\r\x0b\x0c") for v in (province or UNDEFINED_PROVINCE, country))
            rows.append((name, r["row_pos"], names, r["lat"], r["lon"]))
    close = lambda a, b: a is None and b is None or a is not None and b is not None and abs(a - b) <= 0.001
    by_names = {}
    for i, row in enumerate(rows):
        by_names.setdefault(row[2], []).append(i)
    first = {}
    for i in range(len(rows)):
        reached = [i] if i not in first else []
        for j in reached:
            first[j] = i
            for k in by_names[rows[j][2]]:
                if k not in first and k not in reached and close(rows[j][3], rows[k][3]) and close(rows[j][4], rows[k][4]):
                    reached.append(k)
    return sorted((*rows[i][:2], *rows[f][:2]) for i, f in first.items())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_registry_equals_brute_force(spark, data_dir, table_set):
    tables = os.path.join(data_dir, table_set)
    feeds = {n: scan_table(spark, tables, n) for n in (jobs.CONFIRMED, jobs.DEATHS, jobs.RECOVERED, jobs.NEXT)}
    assert sorted(map(tuple, place_registry(feeds).collect())) == _expected(feeds)


def test_chains_join_and_missing_coordinates_match_only_each_other(spark, scratch):
    # Made-up rows: a chain of three spots, the same name without coordinates, and one too far away.
    rows = [(" A", "X", 1.0, 2.0, 1), ("a", "x ", 1.0018, 2.0, 1), ("A", "X", 1.0009, 2.0, 1), ("A", "X", None, 2.0, 1), ("A", "X", 1.01, 2.0, 1)]
    columns = "province_state string, country_region string, lat double, lon double, d_2022_01_01 long"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{scratch}/one.parquet")
    got = {r["row_pos"]: r["first_row"] for r in place_registry({"one": scan_table(spark, scratch, "one")}).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}
