"""Places behind the stored rows: one registry over all feeds, and new cases in the area around each location."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefeed.functions.cleaning import clean_country, clean_province
from casefeed.functions.literals import string_array, struct_array
from casefeed.operators.components import connected_components
from casefeed.operators.keys import null_safe_join
from casefeed.plans import reference_sql as RS
from casefeed.session import settle
from casefeed.sources.feeds import WideFeed

EARTH_RADIUS_KM = 6371.0
# A stored row is one number: its feed's place in the list above these bits, its position below.
_POSITION_BITS = 48


def _folded(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")


def _steps(*names: str) -> Column:
    """The offsets -1, 0 and 1 in every combination, as an array of structs with the given fields."""
    return struct_array([dict(zip(names, steps)) for steps in product((-1, 0, 1), repeat=len(names))], dict.fromkeys(names, "bigint"))


def place_registry(feeds: Mapping[str, WideFeed], tolerance: float = 0.001) -> DataFrame:
    """The place of every stored row of several feeds, named by the place's first row.

    Rows belong together when their cleaned names are equal apart from case and
    surrounding white space and both coordinates differ by at most `tolerance`
    degrees (or are both missing), directly or through other rows. Only
    distinct spots are compared, each with those in neighbouring grid cells.
    """
    rows = reduce(
        DataFrame.unionAll,
        [
            feed.df.select(
                (F.lit(i << _POSITION_BITS).cast("bigint") + F.col("row_pos")).alias("row"),
                F.struct(
                    _folded(clean_province(F.col("province_state"))).alias("province"),
                    _folded(clean_country(F.col("country_region"))).alias("country"),
                ).alias("names"),
                "lat",
                "lon",
            )
            for i, feed in enumerate(feeds.values())
        ],
    )
    spots = settle(rows.groupBy("names", "lat", "lon").agg(F.min("row").alias("spot")))

    size = 2 * tolerance
    y, x = F.floor(F.col("lat") / size), F.floor(F.col("lon") / size)
    one = spots.select("spot", "lat", "lon", F.struct("names", y.alias("y"), x.alias("x")).alias("cell"))
    two = spots.select("*", F.inline(_steps("dy", "dx"))).select(
        F.col("spot").alias("other"),
        F.col("lat").alias("other_lat"),
        F.col("lon").alias("other_lon"),
        F.struct("names", (y + F.col("dy")).alias("y"), (x + F.col("dx")).alias("x")).alias("cell"),
    )

    def close(a: str, b: str) -> Column:
        return F.coalesce(F.abs(F.col(a) - F.col(b)) <= tolerance, F.col(a).isNull() & F.col(b).isNull())

    links = one.join(two, "cell").where((F.col("spot") < F.col("other")) & close("lat", "other_lat") & close("lon", "other_lon"))
    roots = connected_components(links.select("spot", "other")).toDF("spot", "root")
    places = spots.join(roots, "spot", "left").select("names", "lat", "lon", F.coalesce("root", "spot").alias("place"))

    names = string_array(list(feeds))
    position = (1 << _POSITION_BITS) - 1
    return null_safe_join(rows, places, ["names", "lat", "lon"]).select(
        F.get(names, F.shiftright("row", _POSITION_BITS).cast("int")).alias("feed"),
        F.col("row").bitwiseAND(F.lit(position)).alias("row_pos"),
        F.get(names, F.shiftright("place", _POSITION_BITS).cast("int")).alias("first_feed"),
        F.col("place").bitwiseAND(F.lit(position)).alias("first_row"),
    )


def area_new_cases(feed: WideFeed, reach_km: float = 250.0) -> DataFrame:
    """New cases of the last seven days within `reach_km` of each location that has coordinates.

    Locations at one point are summed first. Points are then dealt to cubes of
    `reach_km` in space, so a neighbour lies in the same or an adjoining cube, also
    across the 180th meridian and the poles, and great-circle distance decides.
    """
    last = F.size("counts") - 1
    rows = feed.df.where("lat is not null and lon is not null and not (lat = 0 and lon = 0)").select(
        F.col("row_pos").alias("loc_id"), "lat", "lon", (F.get("counts", last) - F.get("counts", last - 7)).alias("week_new")
    )
    points = rows.groupBy("lat", "lon").agg(F.count("*").alias("rows"), F.sum("week_new").alias("week_new"))

    phi, lam = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    cubes = points.select("*", *[F.floor(v * EARTH_RADIUS_KM / reach_km).alias(k) for k, v in axes.items()])
    around = cubes.select("lat", "lon", "x", "y", "z", F.inline(_steps("dx", "dy", "dz"))).select(
        "lat", "lon", *[(F.col(k) + F.col(f"d{k}")).alias(k) for k in axes]
    )
    others = cubes.withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
    half = F.pow(F.sin(F.radians(F.col("other_lat") - F.col("lat")) / 2), 2) + F.cos(F.radians("lat")) * F.cos(
        F.radians("other_lat")
    ) * F.pow(F.sin(F.radians(F.col("other_lon") - F.col("lon")) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    areas = (
        around.join(others, list(axes))
        .where(distance <= reach_km)
        .groupBy("lat", "lon")
        .agg((F.sum("rows") - 1).alias("neighbours"), F.sum("week_new").alias("area_new"))
    )
    return rows.join(areas, ["lat", "lon"]).select("loc_id", "week_new", "neighbours", "area_new")


# Reference SQL (DuckDB) for tests.
AREA_NEW_CASES_SQL = f"""WITH c AS (SELECT * FROM {RS.cells('confirmed_wide')}),
    l AS (SELECT loc_id, any_value(lat) AS lat, any_value(lon) AS lon,
                 max(value) FILTER (WHERE day_pos = {RS.day_count('confirmed_wide')} - 1)
                 - max(value) FILTER (WHERE day_pos = {RS.day_count('confirmed_wide')} - 8) AS week_new
          FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY loc_id)
SELECT a.loc_id, a.week_new, count(*) - 1 AS neighbours, sum(b.week_new) AS area_new
FROM l a JOIN l b ON 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 250
GROUP BY a.loc_id, a.week_new"""
