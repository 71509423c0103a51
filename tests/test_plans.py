"""Physical-plan properties of the main jobs, and independence from partition counts."""

from __future__ import annotations

import os
import re
from collections import Counter

from casefeed import jobs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_python_nested_loops_or_cartesian(spark, data_dir):
    plan = _plan(jobs.daily_panel(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", plan)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)


def test_null_safe_joins_are_equi_joins(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in (jobs.recovered_join, jobs.snapshot_changes, jobs.live_increments, jobs.near_coordinate_matches):
        plan = _plan(job(spark, tables))
        assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", plan), job.__name__


def test_top_countries_reads_only_two_columns(spark, data_dir):
    df = jobs.top_countries_latest(spark, os.path.join(data_dir, "sf0.001"))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]
    assert scan
    for line in scan:
        fields = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1).split(",")
        data = {f.split(":")[0] for f in fields if not f.startswith("_tmp_metadata")}
        assert data == {"country_region", "d_2023_04_09"}, line


def test_panel_does_not_depend_on_partition_count(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(Counter(map(tuple, jobs.daily_panel(spark, tables).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_increments_sum_to_last_total(spark, data_dir):
    from pyspark.sql import functions as F

    from casefeed.plans.panel import panel_rows
    from casefeed.sources.feeds import scan_table

    tables = os.path.join(data_dir, "sf0.01")
    rows = panel_rows(
        spark, scan_table(spark, tables, "confirmed_wide"), scan_table(spark, tables, "deaths_wide"), scan_table(spark, tables, "recovered_wide")
    ).filter(F.col("is_main"))
    per_loc = rows.groupBy("loc_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("day_pos").alias("days"),
        F.count("C").alias("nonnull"),
        F.first(F.col("Country").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("keyed"),
        F.sum("Confirmed").alias("total_new"),
        F.max_by("C", "day_pos").alias("last_total"),
    )
    clean = per_loc.filter((F.col("n") == F.col("days")) & (F.col("nonnull") == F.col("n")) & F.col("keyed"))
    checked = clean.collect()
    assert checked, "no location qualifies"
    for r in checked:
        assert r["total_new"] == r["last_total"], r["loc_id"]
