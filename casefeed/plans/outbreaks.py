"""How an outbreak moves in each country: reproduction number, and the delay and share of deaths.

Feeds are summed to one series per country first, inside each task and then
across tasks, so all later steps run on one short array per country.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.functions.cleaning import clean_country
from casefeed.functions.literals import date_array
from casefeed.operators.keys import null_safe_join
from casefeed.plans import reference_sql as RS
from casefeed.plans.panel import header_dates
from casefeed.sources.feeds import WideFeed

# Days over which a case infects others, and the days before the first estimate.
INFECTIOUS_DAYS = 14
FIRST_ESTIMATE = 21
LONGEST_DELAY = 28


def national_increments(feed: WideFeed) -> DataFrame:
    """(Country, new): new counts per day, each cell compared with its row's last known one; 0 where either is missing."""
    cells = F.transform("counts", lambda v, t: F.struct(t.alias("day_pos"), v.alias("total")))
    rows = feed.df.select(
        clean_country(F.col("country_region")).alias("Country"), F.filter(cells, lambda c: c["total"].isNotNull()).alias("known")
    )
    rises = F.transform(
        "known",
        lambda c, k: F.struct(
            c["day_pos"].alias("day_pos"), F.coalesce(c["total"] - F.get("known", k - 1)["total"], F.lit(0)).alias("new")
        ),
    )
    # A country without any count still has its row.
    start = F.array(F.struct(F.lit(0).alias("day_pos"), F.lit(0).cast("bigint").alias("new")))
    sums = rows.select("Country", F.inline(F.concat(start, rises))).groupBy("Country", "day_pos").agg(F.sum("new").alias("new"))
    by_day = sums.groupBy("Country").agg(F.map_from_entries(F.collect_list(F.struct("day_pos", "new"))).alias("by_day"))
    days = F.sequence(F.lit(0), F.lit(feed.days - 1))
    return by_day.select("Country", F.transform(days, lambda t: F.coalesce(F.try_element_at("by_day", t), F.lit(0))).alias("new"))


def divide_into_phases(y: np.ndarray, shortest: int, price: float, even: float = 1e-9) -> list[tuple[int, int, float]]:
    """Cut a series into phases, each close to a line; returns (first, last, slope) of each.

    A phase costs ``price`` and its squared distance from its own line. The cheapest division wins; of
    those within ``even`` of it the one with the fewest phases, then with the earliest starts. A series
    shorter than ``shortest`` is one phase.
    """
    n = len(y)
    shortest = min(shortest, n)
    t = np.arange(n, dtype=float)
    level = y - y.mean()  # keeps the sums small
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (t, level, t * t, t * level, level * level)]
    first, end = np.meshgrid(np.arange(n), np.arange(1, n + 1), indexing="ij")
    size = np.maximum(end - first, 1)
    st, sy, stt, sty, syy = (s[end] - s[first] for s in sums)
    tt, ty, yy = stt - st * st / size, sty - st * sy / size, syy - sy * sy / size
    slope = np.divide(ty, tt, out=np.zeros_like(ty), where=tt > 1e-12)
    cost = np.where(end - first >= shortest, price + np.maximum(yy - slope * ty, 0.0), np.inf)  # [first, end - 1]
    # rest[k][s]: the least cost of dividing what follows s into k phases.
    rest = [np.append(np.full(n, np.inf), 0.0)]
    for _ in range(n // shortest):
        rest.append(np.append((cost + rest[-1][1:]).min(axis=1), np.inf))
    limit = min(r[0] for r in rest) + even
    phases, start, spent = [], 0, 0.0
    for left in reversed(range(next(k for k, r in enumerate(rest) if r[0] <= limit))):
        stop = int(np.flatnonzero(spent + cost[start] + rest[left][1:] <= limit)[0]) + 1
        phases.append((start, stop - 1, float(slope[start, stop - 1])))
        spent += cost[start, stop - 1]
        start = stop
    return phases


def outbreak_phases(spark: SparkSession, feed: WideFeed, shortest: int = 14, price: float = 2.0) -> DataFrame:
    """Phases of growth, plateau and decline of each country, from the logarithm of its weekly mean of new cases.

    A phase grows or declines if that moves by more than 0.01 a day, about one percent. Each country is one short array by
    then, which a task divides on its own.
    """
    weekly = F.transform(
        "new",
        lambda _v, t: F.aggregate(
            F.slice("new", F.greatest(t - 5, F.lit(1)), F.least(t + 1, F.lit(7))), F.lit(0.0), lambda a, v: a + F.greatest(v, F.lit(0))
        )
        / F.least(t + 1, F.lit(7)),
    )
    curves = national_increments(feed).select("Country", F.transform(weekly, lambda m: F.log1p(m)).alias("y"))

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (country, k, *phase)
                for country, y in zip(frame["Country"], frame["y"])
                for k, phase in enumerate(divide_into_phases(np.asarray(y, dtype=float), shortest, price), 1)
            ]
            yield pd.DataFrame(rows, columns=["Country", "phase", "first", "last", "slope"])

    found = curves.mapInPandas(divide, "Country string, phase int, first int, last int, slope double")
    dates = date_array(header_dates(spark, feed.headers))
    kind = F.when(F.col("slope") > 0.01, "growth").when(F.col("slope") < -0.01, "decline").otherwise("plateau")
    return found.select(
        "Country", "phase", F.get(dates, F.col("first")).alias("start_date"), F.get(dates, F.col("last")).alias("end_date"), "slope", kind.alias("kind")
    )


def reproduction_number(spark: SparkSession, feed: WideFeed) -> DataFrame:
    """New cases of the last seven days over the infectious pressure on those days, per country and day.

    The pressure sums earlier new cases, weighted by how infectious a case is
    s days on: s * exp(-s / 2), scaled to 1 over two weeks.
    """
    raw = [s * math.exp(-s / 2) for s in range(1, INFECTIOUS_DAYS + 1)]
    weights = [w / sum(raw) for w in raw]

    def at(name: str, t: Column) -> Column:
        return F.coalesce(F.get(name, t), F.lit(0))

    def last_week(name: str, t: Column) -> Column:
        return reduce(add, [at(name, t - d) for d in range(7)])

    new = national_increments(feed).select("Country", F.transform("new", lambda v: F.greatest(v, F.lit(0))).alias("new"))
    pressure = F.transform("new", lambda _v, t: reduce(add, [F.lit(w) * at("new", t - s) for s, w in enumerate(weights, 1)]))
    days = new.select("Country", "new", pressure.alias("pressure")).select("*", F.posexplode("new").alias("day_pos", "new_confirmed"))
    t = F.col("day_pos")
    return days.select(
        "Country",
        t.cast("int").alias("day_pos"),
        F.get(date_array(header_dates(spark, feed.headers)), t).alias("Date"),
        "new_confirmed",
        F.when(t >= FIRST_ESTIMATE, F.try_divide(last_week("new", t), last_week("pressure", t))).alias("r"),
    )


def fatality_delay(confirmed: WideFeed, deaths: WideFeed) -> DataFrame:
    """The delay at which new deaths follow new cases best, and the share of cases that die after it, per country.

    The shortest delay wins among equally good ones. A country whose deaths or
    cases never vary has no delay and no share.
    """
    both = null_safe_join(
        national_increments(confirmed).withColumnRenamed("new", "cases"),
        national_increments(deaths).withColumnRenamed("new", "deaths"),
        ["Country"],
    )
    days = max(min(confirmed.days, deaths.days) - LONGEST_DELAY, 0)
    delayed = both.select("*", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DELAY))).alias("delay"))
    pairs = delayed.select(
        "Country",
        "delay",
        F.inline_outer(
            F.arrays_zip(
                F.slice("cases", F.lit(LONGEST_DELAY + 1) - F.col("delay"), F.lit(days)).alias("x"),
                F.slice("deaths", LONGEST_DELAY + 1, days).alias("y"),
            )
        ),
    )
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    fits = pairs.groupBy("Country", "delay").agg(
        F.when(varies, F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"),
        F.sum("x").alias("cases"),
        F.sum("y").alias("deaths"),
    )
    fit = F.when(F.col("correlation").isNotNull(), F.struct("delay", "correlation", "cases", "deaths"))
    best = fits.groupBy("Country").agg(F.array_sort(F.collect_list(fit)).alias("fits"), F.max("correlation").alias("highest"))
    chosen = best.select("Country", F.get(F.filter("fits", lambda f: f["correlation"] >= F.col("highest") - 1e-9), F.lit(0)).alias("f"))
    return chosen.select(
        "Country",
        F.col("f.delay").alias("delay_days"),
        F.col("f.correlation").alias("correlation"),
        F.when(F.col("f.cases") > 0, F.col("f.deaths") / F.col("f.cases")).alias("fatality"),
    )


# Reference SQL (DuckDB) for tests.
def _national(table: str) -> str:
    return f"""(SELECT "Country", day_pos, any_value(header) AS header, CAST(coalesce(sum(x), 0) AS BIGINT) AS n FROM (
        SELECT {RS.clean_country('country_region')} AS "Country", day_pos, header,
               value - lag(value IGNORE NULLS) OVER (PARTITION BY loc_id ORDER BY day_pos) AS x FROM {RS.cells(table)})
        GROUP BY "Country", day_pos)"""


REPRODUCTION_NUMBER_SQL = f"""WITH s AS (SELECT "Country", day_pos, header, greatest(n, 0) AS n FROM {_national('confirmed_wide')}),
    k AS (SELECT s, s * exp(-s / 2.0) AS w FROM range(1, 15) t(s)),
    p AS (SELECT a."Country", a.day_pos, sum(k.w * b.n) / (SELECT sum(w) FROM k) AS p
          FROM s a CROSS JOIN k JOIN s b ON b."Country" IS NOT DISTINCT FROM a."Country" AND b.day_pos = a.day_pos - k.s
          GROUP BY a."Country", a.day_pos),
    j AS (SELECT s.*, coalesce(p.p, 0) AS p FROM s LEFT JOIN p ON p."Country" IS NOT DISTINCT FROM s."Country" AND p.day_pos = s.day_pos)
SELECT "Country", day_pos, {RS.panel_date('header')} AS "Date", n AS new_confirmed,
       CASE WHEN day_pos >= 21 AND sum(p) OVER w > 0 THEN sum(n) OVER w / sum(p) OVER w END AS r
FROM j WINDOW w AS (PARTITION BY "Country" ORDER BY day_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

FATALITY_DELAY_SQL = f"""WITH x AS {_national('confirmed_wide')}, y AS {_national('deaths_wide')},
    f AS (SELECT y."Country", l.l, CASE WHEN min(x.n) < max(x.n) AND min(y.n) < max(y.n) THEN corr(y.n, x.n) END AS c,
                 sum(x.n) AS cases, sum(y.n) AS deaths
          FROM y CROSS JOIN range(0, 29) l(l) JOIN x ON x."Country" IS NOT DISTINCT FROM y."Country" AND x.day_pos = y.day_pos - l.l
          WHERE y.day_pos >= 28 GROUP BY y."Country", l.l),
    b AS (SELECT *, max(c) OVER (PARTITION BY "Country") AS highest FROM f),
    g AS (SELECT "Country", min(l) FILTER (WHERE c >= highest - 1e-9) AS l FROM b GROUP BY "Country")
SELECT g."Country", CAST(g.l AS INTEGER) AS delay_days, f.c AS correlation, CASE WHEN f.cases > 0 THEN f.deaths / f.cases END AS fatality
FROM g LEFT JOIN f ON f."Country" IS NOT DISTINCT FROM g."Country" AND f.l = g.l"""
