"""Checks run before a panel is built: headers, profiles, alignment and near matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.functions.cleaning import null_tokens
from casefeed.functions.dates import panel_date_text, parse_header_day
from casefeed.plans import reference_sql as RS
from casefeed.plans.panel import location_key
from casefeed.sources.feeds import WideFeed


def day_columns(spark: SparkSession, headers: Sequence[str]) -> DataFrame:
    """One row per day column: position, header text and the d_yyyy_MM_dd day it names."""
    frame = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "day_pos int, header string")
    return frame.select("day_pos", "header", parse_header_day(F.col("header")).alias("day"))


def header_changes(spark: SparkSession, old: Sequence[str], new: Sequence[str]) -> DataFrame:
    """Day columns of two snapshots compared by name: added, removed or kept, with both positions."""
    a = spark.createDataFrame([(h, i) for i, h in enumerate(old)], "header string, old_pos int")
    b = spark.createDataFrame([(h, i) for i, h in enumerate(new)], "header string, new_pos int")
    joined = a.join(b, "header", "full")
    status = (
        F.when(F.col("old_pos").isNull(), F.lit("added")).when(F.col("new_pos").isNull(), F.lit("removed")).otherwise(F.lit("kept"))
    )
    return joined.select("header", "old_pos", "new_pos", status.alias("status"))


def _row_stats(feed: WideFeed) -> DataFrame:
    c = F.col("counts")
    days = feed.days
    drops = F.filter(
        F.sequence(F.lit(1), F.lit(max(days - 1, 1))),
        lambda i: (i < days) & F.get(c, i).isNotNull() & F.get(c, i - 1).isNotNull() & (F.get(c, i) < F.get(c, i - 1)),
    )
    null_key = null_tokens(F.col("country_region")).isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    return feed.df.select(
        "province_state",
        "country_region",
        "lat",
        "lon",
        F.sha2(c.cast("string"), 256).alias("series"),
        F.size(F.filter(c, lambda v: v.isNull())).cast("bigint").alias("null_cells"),
        F.size(drops).cast("bigint").alias("drops"),
        F.coalesce(F.forall(c, lambda v: v == 0), F.lit(False)).cast("bigint").alias("zero_rows"),
        null_key.cast("bigint").alias("null_key_rows"),
    )


def profile_feed(name: str, feed: WideFeed) -> DataFrame:
    """One profile row of a feed scanned without token cleaning (values exactly as stored).

    Distinct rows and distinct keys come from two chained aggregations (rows
    grouped by the identifiers and a digest of their series, then by the
    identifiers), so repeated rows are counted without shuffling any series.
    """
    stats = ("null_cells", "drops", "zero_rows", "null_key_rows")
    ids = ["province_state", "country_region", "lat", "lon"]
    by_row = _row_stats(feed).groupBy(*ids, "series").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(s).alias(s) for s in stats]
    )
    by_key = by_row.groupBy(*ids).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"), *[F.sum(s).alias(s) for s in stats]
    )
    bad_headers = sum(1 for h in feed.headers if panel_date_text(h) is None)
    total = by_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in stats],
    )
    return total.select(
        F.lit(name).alias("feed"),
        F.col("rows").cast("bigint"),
        F.lit(feed.days).cast("int").alias("day_columns"),
        F.lit(bad_headers).cast("int").alias("bad_headers"),
        F.col("null_cells").cast("bigint"),
        F.col("drops").cast("bigint"),
        F.col("zero_rows").cast("bigint"),
        F.col("null_key_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("repeated_keys"),
    )


def feed_profile(feeds: Mapping[str, WideFeed]) -> DataFrame:
    """Profile rows of several feeds, one per feed."""
    frames = [profile_feed(name, feed) for name, feed in feeds.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _stored_key() -> Column:
    return F.struct("province_state", "country_region", "lat", "lon")


def alignment_check(confirmed: WideFeed, deaths: WideFeed) -> DataFrame:
    """Row by row, whether deaths lists the same location as confirmed (exact, null equals null)."""
    same_days = list(confirmed.headers) == list(deaths.headers)
    a = confirmed.df.select("row_pos", _stored_key().alias("ck"))
    b = deaths.df.select("row_pos", _stored_key().alias("dk"))
    both = a.join(b, "row_pos", "full")
    conf_present = F.col("ck").isNotNull()
    death_present = F.col("dk").isNotNull()
    return both.select(
        "row_pos",
        conf_present.alias("conf_present"),
        death_present.alias("death_present"),
        (conf_present & death_present & F.col("ck").eqNullSafe(F.col("dk"))).alias("same_location"),
        F.lit(same_days).alias("same_days"),
    )


def _cleaned(feed: WideFeed, row_name: str) -> DataFrame:
    key = location_key(F.col("province_state"), F.col("country_region"), F.col("lat"), F.col("lon"))
    return feed.df.select(F.col("row_pos").alias(row_name), key.alias("key"))


def unmatched_locations(confirmed: WideFeed, recovered: WideFeed) -> DataFrame:
    """Rows of either feed whose cleaned location has no match in the other (null equals null)."""
    conf = _cleaned(confirmed, "row")
    rec = _cleaned(recovered, "row")
    only_conf = conf.join(rec.select("key"), "key", "left_anti").withColumn("side", F.lit("confirmed_only"))
    only_rec = rec.join(conf.select("key"), "key", "left_anti").withColumn("side", F.lit("recovered_only"))
    both = only_conf.unionByName(only_rec)
    return both.select(
        "side",
        "row",
        F.col("key.p").alias("Province/State"),
        F.col("key.c").alias("Country"),
        F.col("key.lat").alias("latitude"),
        F.col("key.lon").alias("longitude"),
    )


def near_coordinate_matches(confirmed: WideFeed, recovered: WideFeed, tolerance: float = 0.001) -> DataFrame:
    """Recovered-only rows within `tolerance` degrees of a confirmed row with the same names.

    A range join by grid: both sides are bucketed on cells twice the
    tolerance wide, each candidate is replicated to its 3 x 3 neighbouring
    cells, and the equi-join on (names, cell) is followed by the exact
    distance test. No pairs beyond neighbouring cells are ever formed.
    """
    cell = 2.0 * tolerance
    candidates = unmatched_locations(confirmed, recovered).filter(
        (F.col("side") == "recovered_only") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    cand = candidates.select(
        F.col("row").alias("rec_row"),
        F.col("Province/State").alias("p"),
        F.col("Country").alias("c"),
        F.col("latitude").alias("rlat"),
        F.col("longitude").alias("rlon"),
        F.explode(offsets).alias("o"),
    ).select(
        "rec_row",
        "rlat",
        "rlon",
        F.struct(
            "p", "c",
            (F.floor(F.col("rlat") / cell) + F.col("o.a")).alias("blat"),
            (F.floor(F.col("rlon") / cell) + F.col("o.b")).alias("blon"),
        ).alias("bucket"),
    )
    conf = _cleaned(confirmed, "conf_row").filter(F.col("key.lat").isNotNull() & F.col("key.lon").isNotNull())
    conf = conf.select(
        "conf_row",
        F.col("key.lat").alias("clat"),
        F.col("key.lon").alias("clon"),
        F.struct(
            F.col("key.p").alias("p"),
            F.col("key.c").alias("c"),
            F.floor(F.col("key.lat") / cell).alias("blat"),
            F.floor(F.col("key.lon") / cell).alias("blon"),
        ).alias("bucket"),
    )
    pairs = cand.join(conf, "bucket")
    lat_diff = F.col("rlat") - F.col("clat")
    lon_diff = F.col("rlon") - F.col("clon")
    return pairs.filter((F.abs(lat_diff) <= tolerance) & (F.abs(lon_diff) <= tolerance)).select(
        "rec_row", "conf_row", lat_diff.alias("lat_diff"), lon_diff.alias("long_diff")
    )


# Reference SQL (DuckDB) for tests.
DAY_COLUMNS_SQL = f"""SELECT CAST(ordinal_position - 5 AS INTEGER) AS day_pos, column_name AS header, {RS.header_day('column_name')} AS day
FROM information_schema.columns WHERE table_name = 'confirmed_next' AND ordinal_position > 4"""

HEADER_CHANGES_SQL = """WITH a AS (SELECT column_name AS header, CAST(ordinal_position - 5 AS INTEGER) AS old_pos
            FROM information_schema.columns WHERE table_name = 'confirmed_wide' AND ordinal_position > 4),
    b AS (SELECT column_name AS header, CAST(ordinal_position - 5 AS INTEGER) AS new_pos
            FROM information_schema.columns WHERE table_name = 'confirmed_next' AND ordinal_position > 4)
SELECT coalesce(a.header, b.header) AS header, old_pos, new_pos,
       CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM a FULL JOIN b ON a.header = b.header"""

ALIGNMENT_CHECK_SQL = f"""WITH a AS {RS.rows('confirmed_wide')}, b AS {RS.rows('deaths_wide')},
    h AS (SELECT (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
                  WHERE table_name = 'confirmed_wide' AND ordinal_position > 4)
               = (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
                  WHERE table_name = 'deaths_wide' AND ordinal_position > 4) AS same_days)
SELECT coalesce(a.row_pos, b.row_pos) AS row_pos, a.row_pos IS NOT NULL AS conf_present, b.row_pos IS NOT NULL AS death_present,
       coalesce(a.row_pos IS NOT NULL AND b.row_pos IS NOT NULL
                AND a.province_state IS NOT DISTINCT FROM b.province_state AND a.country_region IS NOT DISTINCT FROM b.country_region
                AND a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon, false) AS same_location,
       h.same_days
FROM a FULL JOIN b ON a.row_pos = b.row_pos, h"""

_CLEANED = """(SELECT row_pos AS "row", {p} AS p, {c} AS co, lat, lon FROM {rows})"""
_UNMATCHED_CTE = f"""c AS {_CLEANED.format(p=RS.clean_prov('province_state'), c=RS.clean_country('country_region'), rows=RS.rows('confirmed_wide'))},
    r AS {_CLEANED.format(p=RS.clean_prov('province_state'), c=RS.clean_country('country_region'), rows=RS.rows('recovered_wide'))},
    u AS (SELECT 'confirmed_only' AS side, * FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.p IS NOT DISTINCT FROM c.p
              AND r.co IS NOT DISTINCT FROM c.co AND r.lat IS NOT DISTINCT FROM c.lat AND r.lon IS NOT DISTINCT FROM c.lon)
          UNION ALL
          SELECT 'recovered_only' AS side, * FROM r WHERE NOT EXISTS (SELECT 1 FROM c WHERE r.p IS NOT DISTINCT FROM c.p
              AND r.co IS NOT DISTINCT FROM c.co AND r.lat IS NOT DISTINCT FROM c.lat AND r.lon IS NOT DISTINCT FROM c.lon))"""

UNMATCHED_LOCATIONS_SQL = f"""WITH {_UNMATCHED_CTE}
SELECT side, "row", p AS "Province/State", co AS "Country", lat AS latitude, lon AS longitude FROM u"""

NEAR_COORDINATE_MATCHES_SQL = f"""WITH {_UNMATCHED_CTE}
SELECT u."row" AS rec_row, c."row" AS conf_row, u.lat - c.lat AS lat_diff, u.lon - c.lon AS long_diff
FROM u JOIN c ON u.p IS NOT DISTINCT FROM c.p AND u.co IS NOT DISTINCT FROM c.co
WHERE u.side = 'recovered_only' AND u.lat IS NOT NULL AND u.lon IS NOT NULL AND c.lat IS NOT NULL AND c.lon IS NOT NULL
  AND abs(u.lat - c.lat) <= 0.001 AND abs(u.lon - c.lon) <= 0.001"""
