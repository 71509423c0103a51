"""The daily panel: confirmed, deaths and recovered aligned per location and day.

How the panel is defined
------------------------
* Deaths are paired with confirmed cases by cell ordinal (see
  `operators.alignment`); surplus deaths cells become rows with null
  identifiers.
* Both sides are cleaned (missing province -> 'Not defined', the known padded
  country fixed, headers parsed to dates) and recovered totals are attached
  where province, country, latitude, longitude and date are all equal, null
  equal to null. Repeated recovered locations fan a cell out into several
  rows, ordered by the recovered row.
* Increments are differences to the previous panel row of the same location,
  in panel order, so they run across fanned-out rows; rows with a null
  country or coordinate belong to no group and keep their totals; every null
  difference falls back to the running total.
* `Key` numbers the rows 0..n-1 in panel order.

How it is computed
------------------
Nothing is done cell by cell until the very end, and nothing runs before the
result is asked for. The recovered rows of each location are ranked on their
identifiers alone, in blocks, so a location that holds a large share of the
rows is spread over many tasks. Each match carries its own series and that of
the match before it. Which recovered day
matches which confirmed day depends only on the headers, so it is worked out
once on the driver from the schema and shipped as a literal slot table. The
row count of every location then follows in closed form, the dense key is a
two-level running sum over locations, and a single narrow explode of the
slot table yields the panel rows with their increments: no window over
cells, no global sort.

Results without increments or key need none of that: `matched_cells` joins
the rows to the recovered feed once and explodes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.functions.cleaning import UNDEFINED_PROVINCE, clean_country, clean_province
from casefeed.functions.dates import panel_date_text
from casefeed.functions.literals import bigint_array, date_array, string_array, struct_array
from casefeed.plans import reference_sql as RS
from casefeed.operators.alignment import align_cells_to_rows
from casefeed.operators.increments import grouped_key_present, series_increments
from casefeed.operators.keys import large
from casefeed.operators.numbering import prefix_offsets, ring_within_groups
from casefeed.sources.feeds import WideFeed

PANEL_COLUMNS = (
    "Province/State",
    "Country",
    "latitude",
    "longitude",
    "Date",
    "loc_id",
    "Key",
    "Confirmed",
    "Deaths",
    "Recovered",
)


def header_dates(spark: SparkSession, headers: Sequence[str]) -> list[dt.date | None]:
    """Parse day headers with the panel's date rule (schema metadata, parsed on the driver)."""
    return [panel_date_text(h) for h in headers]


@dataclass(frozen=True)
class _SlotTable:
    """Static layout of one location's panel rows, derived from the headers alone.

    `slots` lists, in panel order, one entry per (confirmed day, matching
    recovered day), or a null row for a day that no recovered day matches.
    `before_matched[n]` / `before_null[n]` count matched entries and null rows
    among the first n days, which gives every row's offset in closed form.
    """

    slots: list[dict]
    before_matched: list[int]
    before_null: list[int]

    @staticmethod
    def build(matches: Sequence[Sequence[int]]) -> "_SlotTable":
        slots: list[dict] = []
        before_matched, before_null = [], []
        matched = nulls = 0
        for i, js in enumerate(matches):
            before_matched.append(matched)
            before_null.append(nulls)
            prev = matches[i - 1] if i > 0 else []
            last_prev = prev[-1] if prev else -1
            if not js:
                slots.append(dict(i=i, t=0, j=-1, jp=-1, lastcur=-1, lastprev=last_prev, m=0, nullrow=True, a=matched, z=nulls))
                nulls += 1
                continue
            for t, j in enumerate(js):
                slots.append(
                    dict(i=i, t=t, j=j, jp=js[t - 1] if t else -1, lastcur=js[-1], lastprev=last_prev,
                         m=len(js), nullrow=False, a=matched, z=nulls)
                )
            matched += len(js)
        before_matched.append(matched)
        before_null.append(nulls)
        return _SlotTable(slots, before_matched, before_null)

    def literal(self) -> Column:
        return struct_array(self.slots, _SLOT_TYPES)


_SLOT_TYPES = {
    "i": "int", "t": "int", "j": "int", "jp": "int", "lastcur": "int", "lastprev": "int",
    "m": "int", "nullrow": "boolean", "a": "bigint", "z": "bigint",
}


def location_key(province: Column, country: Column, lat: Column, lon: Column) -> Column:
    """Cleaned identifiers as one struct: struct equality treats null fields as equal."""
    return F.struct(
        clean_province(province).alias("p"),
        clean_country(country).alias("c"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


_MATCH_TYPES = {"rec_row": "bigint", "k": "bigint", "f": "bigint", "R": "array<bigint>", "P": "array<bigint>"}


def _matches(rec: DataFrame, locations: DataFrame) -> DataFrame:
    """What each location key is matched with: (key, rec_row, k, f, R, P).

    Row k of the f recovered rows of a location has the series R, and P is that of the row before
    it (of the last one for the first). A location without recovered rows has one row of nulls.
    """
    ranked = ring_within_groups(rec.select("key", "rec_row"), "key", "rec_row")
    series = rec.select("rec_row", "R")
    # Only rows with a neighbour look its series up; the others get numbers of their own that match nothing.
    neighbour = F.when(F.col("f") > 1, F.col("before")).otherwise(-1 - F.col("rec_row"))
    before = series.select(F.col("rec_row").alias("neighbour"), F.col("R").alias("P"))
    ranked = ranked.withColumn("neighbour", neighbour).join(large(before), "neighbour", "left")
    matched = ranked.join(large(series), "rec_row").withColumn("P", F.coalesce("P", "R"))
    alone = locations.where("f is null").select("key").distinct()
    alone = alone.select("key", *(F.lit(None).cast(t).alias(c) for c, t in _MATCH_TYPES.items()))
    return matched.select("key", *_MATCH_TYPES).unionAll(alone)


def panel_rows(
    spark: SparkSession,
    confirmed: WideFeed,
    deaths: WideFeed | None = None,
    recovered: WideFeed | None = None,
) -> DataFrame:
    """All panel rows with cumulative values, increments and the dense key.

    Columns: row_ix (row index, = loc_id for confirmed rows), is_main, loc_id,
    cell, day_pos, rec_row, rec_day_pos, Province/State, Country, latitude,
    longitude, Date, C, D, R (running totals), Confirmed, Deaths, Recovered
    (increments) and Key.
    """
    days = confirmed.days
    conf_dates = header_dates(spark, confirmed.headers)
    conf = confirmed.df.select(
        F.col("row_pos").alias("row_ix"),
        "province_state",
        "country_region",
        "lat",
        "lon",
        F.col("counts").alias("C"),
    )
    identifiers = ["province_state", "country_region", "lat", "lon"]
    key = location_key(*map(F.col, identifiers))
    # Deaths cells beyond the confirmed cells become rows without identifiers. The slim rows read no day column.
    if deaths is not None:
        aligned = align_cells_to_rows(deaths, days).withColumnRenamed("cells", "Dv")
        rows = conf.join(aligned, "row_ix", "full")
        lengths = F.lit(days) if deaths.days == days else F.size("Dv")
        slim = conf.select("row_ix", *identifiers, F.lit(True).alias("is_main")).join(
            aligned.select("row_ix", lengths.alias("n")), "row_ix", "full"
        )
        slim = slim.select("row_ix", key.alias("key"), F.coalesce("is_main", F.lit(False)).alias("is_main"), "n")
    else:
        rows = conf.withColumn("Dv", F.lit(None).cast("array<bigint>"))
        slim = conf.select("row_ix", key.alias("key"), F.lit(True).alias("is_main"), F.lit(days).alias("n"))
    slim = slim.withColumn("n_days", F.when(F.col("is_main"), days).otherwise(F.col("n"))).drop("n")

    if recovered is not None:
        rec_dates = header_dates(spark, recovered.headers)
        main_map = [[j for j, d in enumerate(rec_dates) if d == c] for c in conf_dates]
        surplus_map = [[j for j, d in enumerate(rec_dates) if d is None] for _ in conf_dates]
        rec = recovered.df.select(F.col("row_pos").alias("rec_row"), key.alias("key"), F.col("counts").alias("R"))
        slim = slim.join(large(rec.groupBy("key").agg(F.count(F.lit(1)).alias("f"))), "key", "left")
        matches = _matches(rec, slim)
    else:
        main_map = surplus_map = [[] for _ in conf_dates]
        slim = slim.withColumn("f", F.lit(None).cast("bigint"))
        matches = None
    main_slots = _SlotTable.build(main_map)
    surplus_slots = _SlotTable.build(surplus_map)

    n = F.col("n_days")

    def per_table(table: _SlotTable) -> Column:
        return F.col("f") * F.get(bigint_array(table.before_matched), n) + F.get(bigint_array(table.before_null), n)

    total = F.when(F.col("f").isNull(), n.cast("bigint")).otherwise(
        F.when(F.col("is_main"), per_table(main_slots)).otherwise(per_table(surplus_slots))
    )
    base = prefix_offsets(slim.select("row_ix", "n_days", total.alias("total")), "row_ix", "total", "base")
    rows = rows.join(large(base.select("row_ix", "n_days", "base")), "row_ix").select(
        "*",
        F.col("C").isNotNull().alias("is_main"),
        clean_province(F.col("province_state")).alias("prov_c"),
        clean_country(F.col("country_region")).alias("country_c"),
        key.alias("key"),
    )
    # An inner join on the location, which adaptive execution can split on either side where one repeats often.
    if matches is not None:
        panel_pairs = rows.join(large(matches), "key")
    else:
        panel_pairs = rows.select("*", *(F.lit(None).cast(t).alias(c) for c, t in _MATCH_TYPES.items()))

    dates = date_array(conf_dates)

    # Rows of a location without recovered match: one null-recovered row per day.
    unmatched_slots = _SlotTable.build([[] for _ in conf_dates])
    slots = (
        F.when(F.col("f").isNull(), unmatched_slots.literal())
        .when(F.col("is_main"), main_slots.literal())
        .otherwise(surplus_slots.literal())
    )
    k = F.coalesce(F.col("k"), F.lit(0).cast("bigint"))
    usable = F.filter(slots, lambda s: (s["i"] < F.col("n_days")) & (~s["nullrow"] | (k == 0)))
    exploded = panel_pairs.select("*", F.inline(usable))

    i = F.col("i")
    guard = F.col("is_main") & grouped_key_present(F.col("country_c"), F.col("lat"), F.col("lon"))
    first = F.col("nullrow") | ((k == 0) & (F.col("t") == 0))
    C = F.get("C", i)
    Dv = F.get("Dv", i)
    c_diff = F.when(guard, F.when(first, C - F.get("C", i - 1)).otherwise(C - C))
    d_diff = F.when(guard, F.when(first, Dv - F.get("Dv", i - 1)).otherwise(Dv - Dv))
    R = F.when(~F.col("nullrow"), F.get("R", F.col("j")))
    R_prev = (
        F.when(F.col("t") > 0, F.get("R", F.col("jp")))
        .when(k > 0, F.get("P", F.col("lastcur")))
        .when(F.col("lastprev") >= 0, F.get("P", F.col("lastprev")))
    )
    r_diff = F.when(guard, R - R_prev)
    offset = F.when(F.col("f").isNull(), i.cast("bigint")).otherwise(
        F.col("f") * F.col("a") + F.col("z") + F.when(F.col("nullrow"), F.lit(0)).otherwise(k * F.col("m") + F.col("t"))
    )
    result = exploded.select(
        "row_ix",
        "is_main",
        F.when(F.col("is_main"), F.col("row_ix")).alias("loc_id"),
        (F.col("row_ix") * days + i).alias("cell"),
        i.cast("int").alias("day_pos"),
        F.when(~F.col("nullrow"), F.col("rec_row")).alias("rec_row"),
        F.when(~F.col("nullrow"), F.col("j")).cast("int").alias("rec_day_pos"),
        "province_state",
        "country_region",
        F.col("prov_c").alias("Province/State"),
        F.col("country_c").alias("Country"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.when(F.col("is_main"), F.get(dates, i)).alias("Date"),
        C.alias("C"),
        Dv.alias("D"),
        R.alias("R"),
        F.coalesce(c_diff, C).alias("Confirmed"),
        F.coalesce(d_diff, Dv).alias("Deaths"),
        F.coalesce(r_diff, R).alias("Recovered"),
        (F.col("base") + offset).alias("Key"),
    )
    return result


def daily_panel(spark: SparkSession, confirmed: WideFeed, deaths: WideFeed, recovered: WideFeed) -> DataFrame:
    """The published daily panel: the ten fields, increments and the dense key."""
    return panel_rows(spark, confirmed, deaths, recovered).select(*[F.col(f"`{c}`") for c in PANEL_COLUMNS])


def matched_cells(confirmed: WideFeed, deaths: WideFeed | None, recovered: WideFeed) -> DataFrame:
    """Running totals per cell and recovered match, in no order: one join on the location, nothing run ahead.

    Columns: row_ix, is_main, day_pos, rec_row, the cleaned identifiers, C, D and
    R. Matched locations go through an inner join, which adaptive execution can
    split on either side where a location repeats often; days without a
    recovered cell are added apart, once per location.
    """
    days = confirmed.days
    rows = confirmed.df.select(
        F.col("row_pos").alias("row_ix"), "province_state", "country_region", "lat", "lon", F.col("counts").alias("C")
    )
    if deaths is not None:
        rows = rows.join(align_cells_to_rows(deaths, days).withColumnRenamed("cells", "Dv"), "row_ix", "full")
    else:
        rows = rows.withColumn("Dv", F.lit(None).cast("array<bigint>"))
    rows = rows.select(
        "row_ix",
        F.col("C").isNotNull().alias("is_main"),
        location_key(F.col("province_state"), F.col("country_region"), F.col("lat"), F.col("lon")).alias("key"),
        "C",
        "Dv",
    )
    rec = recovered.df.select(
        location_key(F.col("province_state"), F.col("country_region"), F.col("lat"), F.col("lon")).alias("key"),
        F.col("row_pos").alias("rec_row"),
        F.col("counts").alias("R"),
    )
    days_of = {}
    for j, day in enumerate(panel_date_text(h) for h in recovered.headers):
        days_of.setdefault(day, []).append(j)
    main = [days_of.get(panel_date_text(h), []) for h in confirmed.headers]
    surplus = [days_of.get(None, [])] * days  # surplus deaths cells have no date

    def slots(matches: Sequence[Sequence[int]]) -> Column:
        return struct_array([{"i": i, "j": j} for i, js in enumerate(matches) for j in js], {"i": "int", "j": "int"})

    def cells(joined: DataFrame, main_slots: Column, surplus_slots: Column, rec_row: Column, value: Column) -> DataFrame:
        # The last surplus row may be short.
        short = F.filter(surplus_slots, lambda s: s["i"] < F.size("Dv"))
        return joined.select("*", F.inline(F.when(F.col("is_main"), main_slots).otherwise(short))).select(
            "row_ix",
            "is_main",
            F.col("i").alias("day_pos"),
            rec_row.cast("bigint").alias("rec_row"),
            F.col("key.p").alias("Province/State"),
            F.col("key.c").alias("Country"),
            F.col("key.lat").alias("latitude"),
            F.col("key.lon").alias("longitude"),
            F.get("C", F.col("i")).alias("C"),
            F.get("Dv", F.col("i")).alias("D"),
            value.cast("bigint").alias("R"),
        )

    matched = cells(rows.join(large(rec), "key"), slots(main), slots(surplus), F.col("rec_row"), F.get("R", F.col("j")))
    known = rec.select("key").distinct().withColumn("known", F.lit(True))
    every = slots([[-1]] * days)
    alone = cells(
        rows.join(large(known), "key", "left"),
        F.when(F.col("known"), slots([[] if js else [-1] for js in main])).otherwise(every),
        F.when(F.col("known"), slots([[] if js else [-1] for js in surplus])).otherwise(every),
        F.lit(None),
        F.lit(None),
    )
    return matched.unionAll(alone)


def cumulative_panel(spark: SparkSession, confirmed: WideFeed, deaths: WideFeed, recovered: WideFeed) -> DataFrame:
    """The aligned panel before differencing: running totals per cell and recovered match."""
    dates = date_array(header_dates(spark, confirmed.headers))
    return matched_cells(confirmed, deaths, recovered).select(
        (F.col("row_ix") * confirmed.days + F.col("day_pos")).alias("cell"),
        "rec_row",
        F.when(F.col("is_main"), F.col("row_ix")).alias("loc_id"),
        "`Province/State`",
        "Country",
        "latitude",
        "longitude",
        F.when(F.col("is_main"), F.get(dates, F.col("day_pos"))).alias("Date"),
        F.col("C").alias("Confirmed"),
        F.col("D").alias("Deaths"),
        F.col("R").alias("Recovered"),
    )


def recovered_join(spark: SparkSession, confirmed: WideFeed, recovered: WideFeed) -> DataFrame:
    """Recovered running totals attached to confirmed cells (null-safe, fanning out on repeats)."""
    cells = matched_cells(confirmed, None, recovered)
    return cells.select(F.col("row_ix").alias("loc_id"), "day_pos", "rec_row", F.col("R").alias("Recovered"))


def recovered_join_key(spark: SparkSession, confirmed: WideFeed, recovered: WideFeed) -> DataFrame:
    """Rows of the recovered join numbered 0..n-1 by loc_id, day_pos, rec_row (nulls first)."""
    return panel_rows(spark, confirmed, None, recovered).select("loc_id", "day_pos", "rec_row", "Key")


def new_cases(spark: SparkSession, feed: WideFeed, value_name: str = "new_confirmed") -> DataFrame:
    """Per-day increments of one feed on its own, with the fallback to the running total.

    Columns: loc_id, day_pos, Date, <value_name>. Computed inside each row's
    series array, then exploded: no shuffle.
    """
    dates = date_array(header_dates(spark, feed.headers))
    in_group = grouped_key_present(clean_country(F.col("country_region")), F.col("lat"), F.col("lon"))
    per_row = feed.df.select(
        F.col("row_pos").alias("loc_id"),
        F.posexplode(series_increments(F.col("counts"), in_group)).alias("day_pos", value_name),
    )
    return per_row.select(
        "loc_id",
        F.col("day_pos").cast("int").alias("day_pos"),
        F.get(dates, F.col("day_pos")).alias("Date"),
        value_name,
    )


__all__ = [
    "PANEL_COLUMNS",
    "UNDEFINED_PROVINCE",
    "cumulative_panel",
    "daily_panel",
    "header_dates",
    "matched_cells",
    "new_cases",
    "panel_rows",
    "recovered_join",
    "recovered_join_key",
]


# Reference SQL (DuckDB) for tests: the same results computed cell by cell.
DAILY_PANEL_SQL = f"WITH {RS.panel_cte()} SELECT {RS.PANEL_SELECT} FROM panel"

CUMULATIVE_PANEL_SQL = f"""WITH {RS.panel_cte()}
SELECT cell, rec_row, loc_id, p AS "Province/State", co AS "Country", lat AS latitude, lon AS longitude,
       dt AS "Date", cv AS "Confirmed", dv AS "Deaths", rv AS "Recovered" FROM panel"""

_RECOVERED_JOIN_CTE = f"""
    c AS (SELECT loc_id, day_pos, {RS.clean_prov('province_state')} AS p, {RS.clean_country('country_region')} AS co,
                 lat, lon, {RS.panel_date('header')} AS dt FROM {RS.cells('confirmed_wide')}),
    r AS (SELECT rec_row, day_pos AS rec_day, {RS.clean_prov('province_state')} AS p, {RS.clean_country('country_region')} AS co,
                 lat, lon, {RS.panel_date('header')} AS dt, value AS rv FROM {RS.cells('recovered_wide', 'rec_row')}),
    j AS (SELECT c.loc_id, c.day_pos, r.rec_row, r.rec_day, r.rv FROM c LEFT JOIN r
          ON c.p IS NOT DISTINCT FROM r.p AND c.co IS NOT DISTINCT FROM r.co AND c.lat IS NOT DISTINCT FROM r.lat
             AND c.lon IS NOT DISTINCT FROM r.lon AND c.dt IS NOT DISTINCT FROM r.dt)"""

RECOVERED_JOIN_SQL = f'WITH {_RECOVERED_JOIN_CTE} SELECT loc_id, day_pos, rec_row, rv AS "Recovered" FROM j'

DENSE_ROW_KEY_SQL = f"""WITH {_RECOVERED_JOIN_CTE}
SELECT loc_id, day_pos, rec_row, row_number() OVER (ORDER BY loc_id, day_pos, rec_row NULLS FIRST, rec_day) - 1 AS "Key" FROM j"""

NEW_CASES_ONE_FEED_SQL = f"""WITH c AS (SELECT * FROM {RS.cells('confirmed_wide')})
SELECT loc_id, day_pos, {RS.panel_date('header')} AS "Date",
       coalesce(CASE WHEN {RS.clean_country('country_region')} IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
                     THEN value - lag(value) OVER (PARTITION BY loc_id ORDER BY day_pos) END, value) AS new_confirmed
FROM c"""

CLEAN_LOCATION_KEYS_SQL = f"""SELECT row_pos AS loc_id, {RS.clean_prov('province_state')} AS "Province/State",
       {RS.clean_country('country_region')} AS "Country", lat AS latitude, lon AS longitude FROM {RS.rows('confirmed_wide')}"""


def load_series(feed: WideFeed, measure: str) -> DataFrame:
    """One feed in long form, as first loaded: identifiers, Key (= loc_id), the header text as Date, the running total.

    Columns: Province/State, Country, latitude, longitude, Key, Date, <measure>, loc_id.
    Identifiers are not cleaned yet (missing tokens are already null) and Date
    is still the header text.
    """
    headers = string_array(feed.headers)
    cells = feed.df.select(
        "row_pos", "province_state", "country_region", "lat", "lon", F.posexplode("counts").alias("pos", measure)
    )
    return cells.select(
        F.col("province_state").alias("Province/State"),
        F.col("country_region").alias("Country"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("row_pos").alias("Key"),
        F.get(headers, F.col("pos")).alias("Date"),
        F.col(measure),
        F.col("row_pos").alias("loc_id"),
    )


def _series_sql(table: str, measure: str) -> str:
    return f"""SELECT {RS.tok('province_state')} AS "Province/State", {RS.tok('country_region')} AS "Country", lat AS latitude,
       lon AS longitude, loc_id AS "Key", header AS "Date", value AS "{measure}", loc_id FROM {RS.cells(table)}"""


CONFIRMED_SERIES_SQL = _series_sql("confirmed_wide", "Confirmed")
DEATHS_SERIES_SQL = _series_sql("deaths_wide", "Deaths")
RECOVERED_SERIES_SQL = _series_sql("recovered_wide", "Recovered")

UNPIVOT_SERIES_SQL = f"SELECT loc_id, day_pos, header, value FROM {RS.cells('confirmed_next')}"

ZIP_BY_POSITION_SQL = f"""WITH c AS (SELECT loc_id * {RS.day_count('confirmed_wide')} + day_pos AS cell, loc_id, header, value
                  FROM {RS.cells('confirmed_wide')}),
    d AS (SELECT d_row * {RS.day_count('deaths_wide')} + day_pos AS cell, value FROM {RS.cells('deaths_wide', 'd_row')})
SELECT coalesce(c.cell, d.cell) AS cell, c.loc_id, c.header, c.value AS "Confirmed", d.value AS "Deaths"
FROM c FULL JOIN d ON c.cell = d.cell"""
