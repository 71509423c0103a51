"""Per-series analyses of one feed, each computed inside the row's series array.

A location's series is one array row, so every analysis here is a narrow
map (built-in higher-order functions, or one Arrow-batched pandas UDF for the
isotonic fit) followed by an explode: the feed is never shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefeed.functions.cleaning import clean_country
from casefeed.functions.literals import date_array, double_array, string_array
from casefeed.operators.increments import grouped_key_present, series_diff, series_increments
from casefeed.plans import reference_sql as RS
from casefeed.plans.panel import header_dates
from casefeed.sources.feeds import WideFeed


def _in_group() -> Column:
    return grouped_key_present(clean_country(F.col("country_region")), F.col("lat"), F.col("lon"))


def grouped_diff(feed: WideFeed, row_name: str = "rec_row") -> DataFrame:
    """Cell minus the previous day's cell of the same row, no fallback."""
    return feed.df.select(
        F.col("row_pos").alias(row_name),
        F.posexplode(series_diff(F.col("counts"), _in_group())).alias("day_pos", "diff"),
    ).select(row_name, F.col("day_pos").cast("int"), "diff")


def daily_increments(spark: SparkSession, feed: WideFeed, row_name: str, value_name: str) -> DataFrame:
    """Increments with the fallback to the running total, and the parsed Date of each day."""
    dates = date_array(header_dates(spark, feed.headers))
    return feed.df.select(
        F.col("row_pos").alias(row_name),
        F.posexplode(series_increments(F.col("counts"), _in_group())).alias("day_pos", value_name),
    ).select(row_name, F.col("day_pos").cast("int"), F.get(dates, F.col("day_pos")).alias("Date"), value_name)


def trailing_mean(values: Column, width: int = 7) -> Column:
    """Per element: struct(total, used) over the non-null values at positions i - width + 1 .. i."""

    def at(i: Column) -> Column:
        cells = [F.get(values, i - d) for d in range(width)]
        total = sum((F.coalesce(c, F.lit(0)) for c in cells[1:]), F.coalesce(cells[0], F.lit(0)))
        used = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cells[1:]), F.when(cells[0].isNotNull(), 1).otherwise(0))
        return F.struct(total.alias("total"), used.alias("used"))

    return F.transform(values, lambda _v, i: at(i))


def rolling_average_7d(spark: SparkSession, feed: WideFeed) -> DataFrame:
    """Seven-day trailing mean of the non-null increments (by column position)."""
    dates = date_array(header_dates(spark, feed.headers))
    inc = series_increments(F.col("counts"), _in_group())
    per_row = feed.df.select(F.col("row_pos").alias("loc_id"), inc.alias("inc"))
    windows = per_row.select("loc_id", "inc", trailing_mean(F.col("inc")).alias("w"))
    cells = windows.select("loc_id", F.posexplode(F.arrays_zip(F.col("inc").alias("x"), F.col("w").alias("w"))).alias("day_pos", "c"))
    used = F.col("c.w.used")
    return cells.select(
        "loc_id",
        F.col("day_pos").cast("int"),
        F.get(dates, F.col("day_pos")).alias("Date"),
        F.col("c.x").alias("new_confirmed"),
        F.when(used > 0, F.col("c.w.total").cast("double") / used).alias("avg_7d"),
        used.cast("int").alias("days_used"),
    )


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a lambda binding, so it is never recomputed)."""
    return F.get(F.transform(F.array(value), body), 0)


def _median(sorted_values: Column) -> Column:
    n = F.size(sorted_values)
    mid = F.floor(n / 2).cast("int")
    odd = F.get(sorted_values, mid).cast("double")
    even = (F.get(sorted_values, mid - 1) + F.get(sorted_values, mid)).cast("double") / 2
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def median_and_mad(values: Column) -> Column:
    """Struct of the median of the non-null values and the median absolute deviation from it."""
    present = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    return let(
        present,
        lambda s: let(
            _median(s),
            lambda med: F.struct(
                med.alias("median"),
                _median(F.array_sort(F.transform(s, lambda v: F.abs(v.cast("double") - med)))).alias("mad"),
            ),
        ),
    )


def increment_outliers(feed: WideFeed, k: float = 5.0) -> DataFrame:
    """Days whose increment is more than k scaled MADs from the location's median increment."""
    inc = series_increments(F.col("counts"), _in_group())
    per_row = feed.df.select(F.col("row_pos").alias("loc_id"), inc.alias("inc"))
    stats = per_row.select("loc_id", "inc", median_and_mad(F.col("inc")).alias("st"))
    flagged = F.filter(
        F.transform(
            "inc",
            lambda v, i: F.struct(
                i.alias("day_pos"),
                v.alias("new_confirmed"),
                F.try_divide(F.abs(v - F.col("st.median")), F.lit(1.4826) * F.col("st.mad")).alias("score"),
            ),
        ),
        lambda c: (F.col("st.mad") > 0) & (c["score"] > k),
    )
    cells = stats.select("loc_id", F.col("st.median").alias("median"), F.col("st.mad").alias("mad"), F.inline(flagged))
    return cells.select("loc_id", F.col("day_pos").cast("int"), "new_confirmed", "median", "mad", "score")


def isotonic_fit_udf():
    """Arrow-batched UDF: array of counts (nulls skipped) -> isotonic least-squares fit of the non-null cells.

    Built in a factory so the function travels with the task by value and
    executors need nothing beyond numpy and pandas.
    """

    def pava(values: np.ndarray) -> np.ndarray:
        # Pool adjacent violators: merge neighbouring blocks while their means decrease.
        means: list[float] = []
        sizes: list[int] = []
        for v in values:
            means.append(float(v))
            sizes.append(1)
            while len(means) > 1 and means[-2] > means[-1]:
                m2, s2 = means.pop(), sizes.pop()
                m1, s1 = means.pop(), sizes.pop()
                means.append((m1 * s1 + m2 * s2) / (s1 + s2))
                sizes.append(s1 + s2)
        return np.repeat(np.array(means, dtype="float64"), sizes)

    def fit(series: pd.Series) -> pd.Series:
        out = []
        for cells in series:
            values = np.asarray(cells, dtype="float64")  # null becomes NaN
            kept = values[~np.isnan(values)]
            out.append(kept if (np.diff(kept) >= 0).all() else pava(kept))
        return pd.Series(out)

    return F.pandas_udf(fit, T.ArrayType(T.DoubleType()))


def monotone_repair(feed: WideFeed) -> DataFrame:
    """Closest non-decreasing running total per row (isotonic least squares over non-null cells)."""
    nonnull = F.filter(
        F.transform("counts", lambda v, i: F.struct(i.alias("day_pos"), v.alias("value"))),
        lambda s: s["value"].isNotNull(),
    )
    per_row = feed.df.select(
        F.col("row_pos").alias("loc_id"), nonnull.alias("cells"), isotonic_fit_udf()(F.col("counts")).alias("fit")
    )
    return per_row.select(
        "loc_id",
        F.inline(F.arrays_zip(F.col("cells"), F.col("fit").alias("fitted"))),
    ).select("loc_id", F.col("cells.day_pos").cast("int").alias("day_pos"), F.col("cells.value").alias("value"), "fitted")


def ols_slope(points: Column) -> Column:
    """Least-squares slope of y on t over an array of (t, y) structs; null below 3 points.

    t holds small whole numbers, so the t sums are exact; y is shifted by its
    first value, so a constant series gives a slope of exactly zero.
    """

    def fit(pts: Column) -> Column:
        n = F.size(pts).cast("double")
        y0 = F.get(pts, 0)["y"]
        zero = F.struct(*[F.lit(0.0).alias(k) for k in ("st", "sy", "stt", "sty")])
        sums = F.aggregate(
            pts,
            zero,
            lambda acc, p: F.struct(
                (acc["st"] + p["t"]).alias("st"),
                (acc["sy"] + (p["y"] - y0)).alias("sy"),
                (acc["stt"] + p["t"] * p["t"]).alias("stt"),
                (acc["sty"] + p["t"] * (p["y"] - y0)).alias("sty"),
            ),
        )

        def slope(s: Column) -> Column:
            denom = n * s["stt"] - s["st"] * s["st"]
            return F.when(denom != 0, (n * s["sty"] - s["st"] * s["sy"]) / denom)

        return F.when(F.size(pts) >= 3, let(sums, slope))

    return let(points, fit)


def _log_points(values: Column) -> Column:
    return F.filter(
        F.transform(values, lambda v, t: F.struct(t.cast("double").alias("t"), F.log1p(v.cast("double")).alias("y"))),
        lambda p: p["y"].isNotNull(),
    )


def growth_rate_fit(feed: WideFeed, window: int = 14) -> DataFrame:
    """Least-squares slope of ln(1 + total) over the last `window` days, and the doubling time.

    Pass a feed scanned with `day_slice=slice(-window, None)`: only those
    columns are then read.
    """
    last = F.slice("counts", -window, window) if feed.days > window else F.col("counts")
    per_row = feed.df.select(F.col("row_pos").alias("loc_id"), _log_points(last).alias("pts"))
    fitted = per_row.select("loc_id", F.size("pts").cast("int").alias("n_points"), ols_slope(F.col("pts")).alias("rate"))
    return fitted.withColumn("doubling_days", F.when(F.col("rate") > 0, F.log(F.lit(2.0)) / F.col("rate")))


def forecast_new_cases(
    spark: SparkSession, feed: WideFeed, horizon: int = 14, fit_days: int = 14, damping: float = 0.95
) -> DataFrame:
    """Damped log-linear forecast of daily new cases per location.

    The trailing seven-day mean of the increments is fitted over its last
    `fit_days` known values as ln(1 + mean) against time. A trailing mean describes
    the day three days before its end, so the forecast starts from the fitted
    line three days on and continues with a slope that fades by `damping` per
    day, never below zero. A location without any known increment gets null.
    """
    dates = header_dates(spark, feed.headers)
    last_date = dates[-1]
    diffs = series_diff(F.col("counts"))
    per_row = feed.df.select(F.col("row_pos").alias("loc_id"), diffs.alias("inc"))
    means = F.transform(
        "inc",
        lambda x, i: F.aggregate(
            F.filter(F.slice(F.col("inc"), F.greatest(i - 5, F.lit(1)), F.least(i + 1, F.lit(7))), lambda v: v.isNotNull()),
            F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("n")),
            lambda acc, v: F.struct((acc["s"] + v).alias("s"), (acc["n"] + 1).alias("n")),
            lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]),
        ),
    )
    smoothed = per_row.withColumn("m", means)
    known = F.filter(
        F.transform(
            "m",
            lambda v, t: F.struct(
                t.cast("double").alias("t"), F.when(v.isNotNull(), F.log1p(F.greatest(v, F.lit(0.0)))).alias("y")
            ),
        ),
        lambda p: p["y"].isNotNull(),
    )
    # Days without data are passed over, so a gap neither ends the history nor counts as zero.
    points = F.reverse(F.slice(F.reverse(known), 1, fit_days))
    fitted = smoothed.select("loc_id", points.alias("pts")).withColumn("slope", F.coalesce(ols_slope(F.col("pts")), F.lit(0.0)))
    n = F.size("pts").cast("double")
    t_mean = F.aggregate("pts", F.lit(0.0), lambda acc, p: acc + p["t"]) / n
    y_mean = F.aggregate("pts", F.lit(0.0), lambda acc, p: acc + p["y"]) / n
    last_t = F.array_max(F.transform("pts", lambda p: p["t"]))
    level = F.when(F.size("pts") > 0, y_mean + F.col("slope") * (last_t - t_mean + F.lit(3.0)))
    # The slope fades from the last known day on, so it does not run on through a gap before the forecast.
    steps = [sum(damping**k for k in range(1, h + 1)) for h in range(feed.days + horizon + 1)]
    gap = F.coalesce(F.lit(feed.days - 1) - last_t.cast("int"), F.lit(0))
    ahead = F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda h: F.struct(h.alias("horizon"), F.get(double_array(steps), h + F.col("gap")).alias("step")),
    )
    out = fitted.select("loc_id", level.alias("level"), "slope", gap.alias("gap")).select("loc_id", "level", "slope", F.explode(ahead).alias("h"))
    start = F.lit(last_date) if last_date is not None else F.lit(None).cast("date")
    return out.select(
        "loc_id",
        F.col("h.horizon").cast("int").alias("horizon"),
        F.date_add(start, F.col("h.horizon")).alias("Date"),
        F.when(
            F.col("level").isNotNull(),
            F.greatest(F.expm1(F.col("level") + F.col("slope") * F.col("h.step")), F.lit(0.0)),
        ).alias("forecast"),
    )


def downward_revisions(feed: WideFeed, feed_name: str) -> DataFrame:
    """Days where a running total fell below the previous day's; `lasting` if it never recovers."""
    headers = string_array(feed.headers)
    days = feed.days
    c = F.col("counts")
    drops = F.filter(
        F.sequence(F.lit(1), F.lit(max(days - 1, 1))),
        lambda i: (i < days) & F.get(c, i).isNotNull() & F.get(c, i - 1).isNotNull() & (F.get(c, i) < F.get(c, i - 1)),
    )
    per_row = feed.df.select(F.col("row_pos").alias("loc_id"), "counts", F.explode(drops).alias("day_pos"))
    i = F.col("day_pos")
    prev = F.get(c, i - 1)
    later_max = F.array_max(F.slice(c, i + 2, F.greatest(F.lit(days) - i - 1, F.lit(0))))
    return per_row.select(
        F.lit(feed_name).alias("feed"),
        "loc_id",
        i.cast("int").alias("day_pos"),
        F.get(headers, i).alias("header"),
        prev.alias("prev_value"),
        F.get(c, i).alias("value"),
        F.coalesce(later_max < prev, F.lit(True)).alias("lasting"),
    )


def zero_resets(feed: WideFeed) -> DataFrame:
    """Rows that fall back to zero after a positive total: first reset, last positive, stays zero."""
    days = feed.days

    def first_reset(c: Column, p0: Column) -> Column:
        resets = F.filter(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: (p0 > 0) & (i + 1 > p0) & (F.get(c, i) == 0))
        return F.get(resets, 0)

    def describe(c: Column, pos: Column) -> Column:
        return F.struct(
            pos.cast("int").alias("reset_pos"),
            F.try_element_at(F.filter(F.slice(c, 1, pos), lambda v: v > 0), F.lit(-1)).alias("last_positive"),
            F.forall(F.slice(c, pos + 1, F.lit(days) - pos), lambda v: v.isNull() | (v == 0)).alias("stays_zero"),
        )

    def reset(c: Column) -> Column:
        first_positive = F.array_position(F.transform(c, lambda v: v > 0), True)
        return let(let(first_positive, lambda p0: first_reset(c, p0)), lambda pos: F.when(pos.isNotNull(), describe(c, pos)))

    # The series is bound once per row. A filter on the result would be moved to the scan and build the series anew for every day.
    found = F.filter(F.array(let(F.col("counts"), reset)), lambda r: r.isNotNull())
    return feed.df.select(F.col("row_pos").alias("rec_row"), F.inline(found))


def stalled_series(feed: WideFeed) -> DataFrame:
    """Last day each row's running total rose above the previous non-null total."""
    days = feed.days
    nonnull = F.filter(
        F.transform("counts", lambda v, i: F.struct(i.alias("pos"), v.alias("v"))), lambda s: s["v"].isNotNull()
    )
    per_row = feed.df.select(F.col("row_pos").alias("rec_row"), nonnull.alias("nn")).filter(F.size("nn") > 0)
    nn = F.col("nn")
    rises = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(nn) - 1, F.lit(1))),
        lambda k: (k < F.size(nn)) & (F.get(nn, k)["v"] > F.get(nn, k - 1)["v"]),
    )
    last_rise = F.get(nn, F.try_element_at(rises, F.lit(-1)))["pos"]
    with_rise = per_row.withColumn("last_rise_pos", last_rise.cast("int"))
    anchor = F.coalesce(F.col("last_rise_pos"), F.get(nn, 0)["pos"])
    return with_rise.select(
        "rec_row",
        "last_rise_pos",
        (F.lit(days - 1) - anchor).cast("int").alias("flat_days"),
        F.try_element_at(nn, F.lit(-1))["v"].alias("final_value"),
    )


# Reference SQL (DuckDB) for tests.
def _in_group_sql() -> str:
    return f"{RS.clean_country('country_region')} IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"


GROUPED_DIFF_SQL = f"""SELECT rec_row, day_pos,
    CASE WHEN {_in_group_sql()} THEN value - lag(value) OVER (PARTITION BY rec_row ORDER BY day_pos) END AS diff
FROM {RS.cells('recovered_wide', 'rec_row')}"""

RECOVERED_DAILY_SQL = f"""SELECT rec_row, day_pos, {RS.panel_date('header')} AS "Date",
    coalesce(CASE WHEN {_in_group_sql()} THEN value - lag(value) OVER (PARTITION BY rec_row ORDER BY day_pos) END, value) AS new_recovered
FROM {RS.cells('recovered_wide', 'rec_row')}"""

_NEW_CASES = f"""nc AS (SELECT loc_id, day_pos, {RS.panel_date('header')} AS "Date",
    coalesce(CASE WHEN {_in_group_sql()} THEN value - lag(value) OVER (PARTITION BY loc_id ORDER BY day_pos) END, value) AS x
    FROM {RS.cells('confirmed_wide')})"""

ROLLING_AVERAGE_7D_SQL = f"""WITH {_NEW_CASES}
SELECT loc_id, day_pos, "Date", x AS new_confirmed, avg(x) OVER w AS avg_7d, CAST(count(x) OVER w AS INTEGER) AS days_used
FROM nc WINDOW w AS (PARTITION BY loc_id ORDER BY day_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

INCREMENT_OUTLIERS_SQL = f"""WITH {_NEW_CASES},
    m AS (SELECT loc_id, median(x) AS med FROM nc WHERE x IS NOT NULL GROUP BY loc_id),
    a AS (SELECT nc.loc_id, median(abs(nc.x - m.med)) AS mad FROM nc JOIN m USING (loc_id) WHERE x IS NOT NULL GROUP BY nc.loc_id),
    s AS (SELECT nc.loc_id, nc.day_pos, nc.x AS new_confirmed, CAST(m.med AS DOUBLE) AS median, CAST(a.mad AS DOUBLE) AS mad,
                 abs(nc.x - m.med) / (1.4826 * a.mad) AS score
          FROM nc JOIN m USING (loc_id) JOIN a USING (loc_id) WHERE a.mad > 0 AND nc.x IS NOT NULL)
SELECT * FROM s WHERE score > 5"""

GROWTH_RATE_FIT_SQL = f"""WITH c AS (SELECT * FROM {RS.cells('confirmed_wide')}),
    pts AS (SELECT loc_id, CAST(day_pos - ({RS.day_count('confirmed_wide')} - 14) AS DOUBLE) AS t, ln(1 + value) AS y
            FROM c WHERE day_pos >= {RS.day_count('confirmed_wide')} - 14),
    f AS (SELECT loc_id, CAST(count(y) AS INTEGER) AS n_points,
                 CASE WHEN count(y) >= 3 THEN regr_slope(y, t) END AS rate FROM pts GROUP BY loc_id)
SELECT loc_id, n_points, rate, CASE WHEN rate > 0 THEN ln(2) / rate END AS doubling_days FROM f"""


def _revisions(table: str, feed: str) -> str:
    return f"""SELECT '{feed}' AS feed, loc_id, day_pos, header, prev AS prev_value, value,
        coalesce(NOT (later >= prev), true) AS lasting FROM (
        SELECT *, lag(value) OVER (PARTITION BY loc_id ORDER BY day_pos) AS prev,
               max(value) OVER (PARTITION BY loc_id ORDER BY day_pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
        FROM {RS.cells(table)}) WHERE value < prev"""


DOWNWARD_REVISIONS_SQL = f"{_revisions('confirmed_wide', 'confirmed')} UNION ALL {_revisions('deaths_wide', 'deaths')}"

ZERO_RESETS_SQL = f"""WITH c AS (SELECT * FROM {RS.cells('recovered_wide', 'rec_row')}),
    p AS (SELECT rec_row, min(day_pos) FILTER (WHERE value > 0) AS p0 FROM c GROUP BY rec_row),
    r AS (SELECT c.rec_row, min(c.day_pos) AS reset_pos FROM c JOIN p USING (rec_row) WHERE c.value = 0 AND c.day_pos > p.p0 GROUP BY c.rec_row)
SELECT r.rec_row, r.reset_pos,
    arg_max(c.value, c.day_pos) FILTER (WHERE c.value > 0 AND c.day_pos < r.reset_pos) AS last_positive,
    bool_and(c.value IS NULL OR c.value = 0) FILTER (WHERE c.day_pos >= r.reset_pos) AS stays_zero
FROM r JOIN c USING (rec_row) GROUP BY r.rec_row, r.reset_pos"""

STALLED_SERIES_SQL = f"""WITH c AS (SELECT rec_row, day_pos, value FROM {RS.cells('recovered_wide', 'rec_row')} WHERE value IS NOT NULL),
    l AS (SELECT *, lag(value) OVER (PARTITION BY rec_row ORDER BY day_pos) AS prev FROM c),
    g AS (SELECT rec_row, CAST(max(day_pos) FILTER (WHERE value > prev) AS INTEGER) AS last_rise_pos,
                 min(day_pos) AS first_pos, arg_max(value, day_pos) AS final_value FROM l GROUP BY rec_row)
SELECT rec_row, last_rise_pos, CAST({RS.day_count('recovered_wide')} - 1 - coalesce(last_rise_pos, first_pos) AS INTEGER) AS flat_days,
       final_value FROM g"""
