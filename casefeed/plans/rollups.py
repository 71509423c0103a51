"""Roll-ups of feeds and panels to countries, weeks and days.

Every roll-up is a `groupBy` with partial (map-side) aggregation, so a
country holding a large share of all locations is pre-summed inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefeed.functions.cleaning import clean_country
from casefeed.functions.literals import date_array
from casefeed.operators.keys import null_safe_join
from casefeed.plans import reference_sql as RS
from casefeed.plans.panel import header_dates
from casefeed.sources.feeds import WideFeed


def _country_day_sums(spark: SparkSession, feed: WideFeed, name: str) -> DataFrame:
    dates = date_array(header_dates(spark, feed.headers))
    cells = feed.df.select(clean_country(F.col("country_region")).alias("Country"), F.posexplode("counts").alias("pos", "v"))
    return cells.groupBy("Country", F.get(dates, F.col("pos")).alias("Date")).agg(F.sum("v").alias(name))


def country_cumulative_series(spark: SparkSession, confirmed: WideFeed, deaths: WideFeed) -> DataFrame:
    """Per (Country, Date): summed running totals of both feeds and the number of confirmed locations."""
    both = null_safe_join(
        _country_day_sums(spark, confirmed, "confirmed"), _country_day_sums(spark, deaths, "deaths"), ["Country", "Date"], "full"
    )
    locations = confirmed.df.groupBy(clean_country(F.col("country_region")).alias("Country")).agg(
        F.count(F.lit(1)).alias("locations")
    )
    out = null_safe_join(both, locations, ["Country"], "left")
    return out.select("Country", "Date", "confirmed", "deaths", F.coalesce("locations", F.lit(0)).alias("locations"))


def country_daily_totals(panel: DataFrame) -> DataFrame:
    """Daily panel summed per (Country, Date); null country and null date are groups of their own."""
    return panel.groupBy("Country", "Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Confirmed").alias("Confirmed"),
        F.sum("Deaths").alias("Deaths"),
        F.sum("Recovered").alias("Recovered"),
    )


def weekly_location_totals(panel: DataFrame) -> DataFrame:
    """Daily panel summed per location and Monday-starting week."""
    rows = panel.filter(F.col("loc_id").isNotNull() & F.col("Date").isNotNull())
    week = F.date_trunc("week", F.col("Date")).cast("date").alias("week_start")
    return rows.groupBy("loc_id", week).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("Confirmed").alias("Confirmed"),
        F.sum("Deaths").alias("Deaths"),
        F.sum("Recovered").alias("Recovered"),
    )


def top_countries_latest(last_day: WideFeed, n: int = 10) -> DataFrame:
    """The n countries with the largest total on the feed's last day column.

    Scan the feed with `day_slice=slice(-1, None)` so only that column is read.
    The top n is taken per partition before the final merge.
    """
    totals = (
        last_day.df.select(clean_country(F.col("country_region")).alias("Country"), F.get("counts", F.size("counts") - 1).alias("v"))
        .filter(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.coalesce(F.sum("v"), F.lit(0)).alias("total"))
    )
    top = totals.orderBy(F.col("total").desc(), F.col("Country").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("Country").asc())))
    return ranked.select(F.col("rank").cast("int"), "Country", "total")


def increment_quantiles(new_cases: DataFrame, value: str = "new_confirmed", accuracy: int = 10_000) -> DataFrame:
    """Per Date: exact count, min and max, and approximate p50/p90/p99 (rank error 1/accuracy)."""
    rows = new_cases.filter(F.col("Date").isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    stats = rows.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.min(value).alias("min_value"), F.max(value).alias("max_value")
    )
    return stats.select(
        "Date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "min_value", "max_value"
    )


def active_cases(cumulative: DataFrame) -> DataFrame:
    """Running confirmed less deaths and recoveries, per aligned cell and recovered match."""
    return cumulative.select(
        "cell", "rec_row", "loc_id", "Date", (F.col("Confirmed") - F.col("Deaths") - F.col("Recovered")).alias("active")
    )


def panel_checksums(panel: DataFrame) -> DataFrame:
    """One row of counts and sums that identify a panel run."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Confirmed") < 0, 1)).alias("negative_confirmed"),
        F.count(F.when(F.col("Recovered").isNull(), 1)).alias("null_recovered"),
        F.count(F.when(F.col("latitude").isNull(), 1)).alias("null_latitude"),
        F.coalesce(F.sum("Confirmed"), F.lit(0)).alias("sum_confirmed"),
        F.coalesce(F.sum("Deaths"), F.lit(0)).alias("sum_deaths"),
        F.coalesce(F.sum("Recovered"), F.lit(0)).alias("sum_recovered"),
        F.max("Key").alias("max_key"),
    )


# Reference SQL (DuckDB) for tests.
PANEL_CHECKSUMS_SQL = f"""WITH {RS.panel_cte()}, dp AS (SELECT {RS.PANEL_SELECT} FROM panel)
SELECT count(*) AS rows, count(*) FILTER (WHERE "Confirmed" < 0) AS negative_confirmed,
       count(*) FILTER (WHERE "Recovered" IS NULL) AS null_recovered, count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
       coalesce(sum("Confirmed"), 0) AS sum_confirmed, coalesce(sum("Deaths"), 0) AS sum_deaths,
       coalesce(sum("Recovered"), 0) AS sum_recovered, max("Key") AS max_key FROM dp"""

COUNTRY_DAILY_TOTALS_SQL = f"""WITH {RS.panel_cte()}, dp AS (SELECT {RS.PANEL_SELECT} FROM panel)
SELECT "Country", "Date", count(*) AS rows, sum("Confirmed") AS "Confirmed", sum("Deaths") AS "Deaths",
       sum("Recovered") AS "Recovered" FROM dp GROUP BY "Country", "Date\""""

WEEKLY_LOCATION_TOTALS_SQL = f"""WITH {RS.panel_cte()}, dp AS (SELECT {RS.PANEL_SELECT} FROM panel)
SELECT loc_id, CAST(date_trunc('week', "Date") AS DATE) AS week_start, count(*) AS days, sum("Confirmed") AS "Confirmed",
       sum("Deaths") AS "Deaths", sum("Recovered") AS "Recovered"
FROM dp WHERE loc_id IS NOT NULL AND "Date" IS NOT NULL GROUP BY loc_id, week_start"""

ACTIVE_CASES_SQL = f"""WITH {RS.panel_cte()}
SELECT cell, rec_row, loc_id, dt AS "Date", cv - dv - rv AS active FROM panel"""


def _country_sums(table: str, name: str) -> str:
    return f"""(SELECT {RS.clean_country('country_region')} AS "Country", {RS.panel_date('header')} AS "Date", sum(value) AS {name}
        FROM {RS.cells(table)} GROUP BY ALL)"""


COUNTRY_CUMULATIVE_SERIES_SQL = f"""WITH a AS {_country_sums('confirmed_wide', 'confirmed')}, b AS {_country_sums('deaths_wide', 'deaths')},
    l AS (SELECT {RS.clean_country('country_region')} AS "Country", count(*) AS locations FROM confirmed_wide GROUP BY ALL),
    ab AS (SELECT coalesce(a."Country", b."Country") AS "Country", coalesce(a."Date", b."Date") AS "Date", a.confirmed, b.deaths
           FROM a FULL JOIN b ON a."Country" IS NOT DISTINCT FROM b."Country" AND a."Date" IS NOT DISTINCT FROM b."Date")
SELECT ab."Country", ab."Date", ab.confirmed, ab.deaths, coalesce(l.locations, 0) AS locations
FROM ab LEFT JOIN l ON ab."Country" IS NOT DISTINCT FROM l."Country\""""

TOP_COUNTRIES_LATEST_SQL = f"""WITH c AS (SELECT * FROM {RS.cells('confirmed_wide')} WHERE day_pos = {RS.day_count('confirmed_wide')} - 1),
    t AS (SELECT {RS.clean_country('country_region')} AS "Country", coalesce(sum(value), 0) AS total FROM c GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, "Country" COLLATE "binary") AS INTEGER) AS rank, "Country", total
FROM t WHERE "Country" IS NOT NULL ORDER BY total DESC, "Country" COLLATE "binary" LIMIT 10"""
