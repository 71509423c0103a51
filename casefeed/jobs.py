"""Runnable jobs: each takes a SparkSession and a folder of parquet tables.

The folder holds the wide feeds `confirmed_wide`, `deaths_wide`,
`recovered_wide`, the later snapshot `confirmed_next` and the report log
`feed_reports`, each as `<name>.parquet`. Every job returns a DataFrame;
jobs that keep tables or stream state write them below the session's
checkpoint folder (see `casefeed.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.operators.alignment import zip_by_position as _zip
from casefeed.operators.reshape import unpivot_series as _unpivot
from casefeed.plans import outbreaks as O
from casefeed.plans import panel as P
from casefeed.plans import places as L
from casefeed.plans import quality as Q
from casefeed.plans import refresh as H
from casefeed.plans import reports as R
from casefeed.plans import rollups as U
from casefeed.plans import series as S
from casefeed.plans import snapshots as N
from casefeed.session import checkpoint_root, work_folder
from casefeed.sinks import records as W
from casefeed.sinks import versions as V
from casefeed.sources.feeds import ID_COLUMNS, WideFeed, read_feed_headers, scan_table, table_path
from casefeed.sources.feeds import scan_wide_feed as read_wide_feed
from casefeed.sources.reports import REPORT_SCHEMA, read_reports
from casefeed.streaming import reports as SR
from casefeed.streaming.tables import merge_into_series, part_names, read_parts, replace_parts

CONFIRMED, DEATHS, RECOVERED, NEXT, REPORTS = (
    "confirmed_wide",
    "deaths_wide",
    "recovered_wide",
    "confirmed_next",
    "feed_reports",
)


def _feed(spark: SparkSession, tables: str, name: str, **kw) -> WideFeed:
    return scan_table(spark, tables, name, **kw)


def _stored(spark: SparkSession, tables: str, name: str, day_slice: slice | None = None) -> WideFeed:
    """A feed with identifiers exactly as stored (no missing-token cleaning)."""
    return read_wide_feed(spark, table_path(tables, name), missing_tokens=(), day_slice=day_slice)


def _reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_reports(spark, table_path(tables, REPORTS))


# The stored panel


def incremental_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Store the panel of the base feeds, refresh it from the later snapshot and the reports, and return what changed."""
    folder = work_folder(spark, "incremental_panel")
    deaths, recovered = _stored(spark, tables, DEATHS), _stored(spark, tables, RECOVERED)
    V.refresh_panel(H.location_months(spark, _stored(spark, tables, CONFIRMED), deaths, recovered), folder)
    V.refresh_panel(H.location_months(spark, _stored(spark, tables, NEXT), deaths, recovered, _latest(spark, tables)), folder)
    return V.panel_changes(spark, folder)


# Feeds, cells and alignment


def scan_wide_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The confirmed feed as stored rows: position, identifiers (tokens nulled) and the day array."""
    return _feed(spark, tables, CONFIRMED).df


def day_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Day columns of the later snapshot with their position and day."""
    return Q.day_columns(spark, read_feed_headers(spark, table_path(tables, NEXT)))


def unpivot_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell of the later snapshot as a row."""
    return _unpivot(_feed(spark, tables, NEXT))


def zip_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed and deaths cells paired by ordinal position."""
    return _zip(_feed(spark, tables, CONFIRMED), _feed(spark, tables, DEATHS))


def clean_location_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed locations with the cleaned keys used for joining and grouping."""
    f = _feed(spark, tables, CONFIRMED).df
    key = P.location_key(F.col("province_state"), F.col("country_region"), F.col("lat"), F.col("lon"))
    return f.select(
        F.col("row_pos").alias("loc_id"),
        key["p"].alias("Province/State"),
        key["c"].alias("Country"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )


def confirmed_series(spark: SparkSession, tables: str) -> DataFrame:
    """The confirmed feed in long form as first loaded."""
    return P.load_series(_feed(spark, tables, CONFIRMED), "Confirmed")


def deaths_series(spark: SparkSession, tables: str) -> DataFrame:
    """The deaths feed in long form as first loaded."""
    return P.load_series(_feed(spark, tables, DEATHS), "Deaths")


def recovered_series(spark: SparkSession, tables: str) -> DataFrame:
    """The recovered feed in long form as first loaded."""
    return P.load_series(_feed(spark, tables, RECOVERED), "Recovered")


def recovered_join(spark: SparkSession, tables: str) -> DataFrame:
    """Recovered running totals attached to confirmed cells."""
    return P.recovered_join(spark, _feed(spark, tables, CONFIRMED), _feed(spark, tables, RECOVERED))


def dense_row_key(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the recovered join numbered 0..n-1 in panel order."""
    return P.recovered_join_key(spark, _feed(spark, tables, CONFIRMED), _feed(spark, tables, RECOVERED))


def grouped_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Day-over-day differences of the recovered feed, without fallback."""
    return S.grouped_diff(_feed(spark, tables, RECOVERED))


def recovered_daily(spark: SparkSession, tables: str) -> DataFrame:
    """New recoveries per recovered row and day, with the fallback to the running total."""
    return S.daily_increments(spark, _feed(spark, tables, RECOVERED), "rec_row", "new_recovered")


def new_cases_one_feed(spark: SparkSession, tables: str) -> DataFrame:
    """New confirmed cases per location and day from the confirmed feed alone."""
    return P.new_cases(spark, _feed(spark, tables, CONFIRMED))


# The daily panel and what is built on it


def _panel_feeds(spark: SparkSession, tables: str):
    return _feed(spark, tables, CONFIRMED), _feed(spark, tables, DEATHS), _feed(spark, tables, RECOVERED)


def daily_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The published daily panel."""
    return P.daily_panel(spark, *_panel_feeds(spark, tables))


def cumulative_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The aligned panel of running totals, before differencing."""
    return P.cumulative_panel(spark, *_panel_feeds(spark, tables))


def active_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Running confirmed less deaths and recoveries per aligned cell."""
    return U.active_cases(cumulative_panel(spark, tables))


def panel_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """One row of checksums of the daily panel."""
    return U.panel_checksums(daily_panel(spark, tables))


def country_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily panel per country and day."""
    return U.country_daily_totals(daily_panel(spark, tables))


def weekly_location_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily panel per location and week."""
    return U.weekly_location_totals(daily_panel(spark, tables))


def daily_panel_json(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the daily panel as JSON Lines and read the published records back."""
    folder = work_folder(spark, "daily_panel_json")
    W.write_json_lines(W.json_records(daily_panel(spark, tables)), folder)
    return W.read_json_lines(spark, folder)


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the daily panel as CSV and read the export back."""
    folder = work_folder(spark, "csv_export")
    W.csv_export(daily_panel(spark, tables), folder)
    return W.read_csv_export(spark, folder)


def refresh_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the whole panel from the current feeds and replace the published snapshot."""
    folder = f"{checkpoint_root(spark)}/casefeed/published_panel"
    W.refresh_snapshot(daily_panel(spark, tables), folder)
    return W.read_snapshot(spark, folder)


# Roll-ups and per-series analyses


def country_cumulative_series(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals per country and day of confirmed and deaths."""
    return U.country_cumulative_series(spark, _feed(spark, tables, CONFIRMED), _feed(spark, tables, DEATHS))


def top_countries_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The ten countries with most confirmed cases on the last day."""
    return U.top_countries_latest(_feed(spark, tables, CONFIRMED, day_slice=slice(-1, None)))


def increment_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate spread of daily new cases across locations per day."""
    return U.increment_quantiles(new_cases_one_feed(spark, tables))


def rolling_average_7d(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-day trailing mean of new confirmed cases per location."""
    return S.rolling_average_7d(spark, _feed(spark, tables, CONFIRMED))


def increment_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Days with an extreme increment for their location (robust z-score above 5)."""
    return S.increment_outliers(_feed(spark, tables, CONFIRMED))


def monotone_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Isotonic repair of each confirmed series."""
    return S.monotone_repair(_feed(spark, tables, CONFIRMED))


def growth_rate_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Exponential growth rate and doubling time over the last two weeks."""
    return S.growth_rate_fit(_feed(spark, tables, CONFIRMED, day_slice=slice(-14, None)))


def forecast_new_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Two-week forecast of daily new confirmed cases per location."""
    return S.forecast_new_cases(spark, _feed(spark, tables, CONFIRMED))


def downward_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every fall of a running total in the confirmed and deaths feeds."""
    return S.downward_revisions(_feed(spark, tables, CONFIRMED), "confirmed").unionByName(
        S.downward_revisions(_feed(spark, tables, DEATHS), "deaths")
    )


def zero_resets(spark: SparkSession, tables: str) -> DataFrame:
    """Recovered series that fall back to zero after being positive."""
    return S.zero_resets(_feed(spark, tables, RECOVERED))


def stalled_series(spark: SparkSession, tables: str) -> DataFrame:
    """Recovered series that stopped growing."""
    return S.stalled_series(_feed(spark, tables, RECOVERED))


def reproduction_number(spark: SparkSession, tables: str) -> DataFrame:
    """Effective reproduction number per country and day."""
    return O.reproduction_number(spark, _feed(spark, tables, CONFIRMED))


def outbreak_phases(spark: SparkSession, tables: str) -> DataFrame:
    """Phases of growth, plateau and decline of each country's outbreak."""
    return O.outbreak_phases(spark, _feed(spark, tables, CONFIRMED))


def fatality_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Days by which deaths trail cases, and the share of cases that die, per country."""
    return O.fatality_delay(_feed(spark, tables, CONFIRMED), _feed(spark, tables, DEATHS))


def area_new_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Last week's new cases within 250 km of each location."""
    return L.area_new_cases(_feed(spark, tables, CONFIRMED, day_slice=slice(-8, None)))


def place_registry(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every stored row of the four feeds."""
    return L.place_registry({name: _feed(spark, tables, name) for name in (CONFIRMED, DEATHS, RECOVERED, NEXT)})


# Checks before a run


def feed_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Validation summary of the four wide feeds."""
    return Q.feed_profile({name: _stored(spark, tables, name) for name in (CONFIRMED, DEATHS, RECOVERED, NEXT)})


def alignment_check(spark: SparkSession, tables: str) -> DataFrame:
    """Row-by-row check that deaths lists the same locations and days as confirmed."""
    return Q.alignment_check(_stored(spark, tables, CONFIRMED), _stored(spark, tables, DEATHS))


def unmatched_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed and recovered rows whose cleaned location has no partner."""
    return Q.unmatched_locations(_feed(spark, tables, CONFIRMED), _feed(spark, tables, RECOVERED))


def near_coordinate_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Recovered-only rows within 0.001 degrees of a confirmed location of the same names."""
    return Q.near_coordinate_matches(_feed(spark, tables, CONFIRMED), _feed(spark, tables, RECOVERED))


def header_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Day columns appended, removed or moved between the two confirmed snapshots."""
    return Q.header_changes(
        spark, read_feed_headers(spark, table_path(tables, CONFIRMED)), read_feed_headers(spark, table_path(tables, NEXT))
    )


# Snapshot comparison


def snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Cells inserted, updated or deleted between the two confirmed snapshots."""
    return N.snapshot_changes(_stored(spark, tables, CONFIRMED), _stored(spark, tables, NEXT))


def location_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Locations added or removed by the later snapshot and the shift of kept ones."""
    return N.location_changes(_stored(spark, tables, CONFIRMED), _stored(spark, tables, NEXT))


def cell_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Versioned history of every confirmed cell across the two snapshots."""
    return N.cell_versions(_stored(spark, tables, CONFIRMED), _stored(spark, tables, NEXT))


# The report log (batch)


def parse_report_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct report_date texts, their day and row counts."""
    return R.parse_report_dates(_reports(spark, tables))


def report_arrival_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Volume, late arrivals, revisions and redeliveries per feed and day."""
    return R.arrival_stats(_reports(spark, tables))


def report_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Reporting delay distribution per feed."""
    return R.lag_quantiles(_reports(spark, tables))


def _latest(spark: SparkSession, tables: str) -> DataFrame:
    return R.latest_reports(R.valid_records(_reports(spark, tables)))


def reports_known_at(spark: SparkSession, tables: str) -> DataFrame:
    """The counts as they were known at each past midnight, beside those known now."""
    return R.known_at_midnights(R.valid_records(_reports(spark, tables)))


def live_increments(spark: SparkSession, tables: str) -> DataFrame:
    """New counts per location, feed and reported day from the live reports and the base feeds."""
    last = slice(-1, None)
    bases = {
        "confirmed": _stored(spark, tables, CONFIRMED, last),
        "deaths": _stored(spark, tables, DEATHS, last),
        "recovered": _stored(spark, tables, RECOVERED, last),
    }
    return R.live_increments(spark, _latest(spark, tables), bases)


def missing_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Locations, feeds and new days of the later snapshot without a valid report."""
    return R.missing_reports(
        spark, _stored(spark, tables, NEXT), list(read_feed_headers(spark, table_path(tables, CONFIRMED))), R.valid_records(_reports(spark, tables))
    )


def reports_vs_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Latest confirmed reports reconciled with the later snapshot."""
    return R.reports_vs_snapshot(spark, _latest(spark, tables), _stored(spark, tables, NEXT))


def extend_feed_from_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The base confirmed feed extended by the days the live reports cover."""
    records = R.valid_records(_reports(spark, tables))
    return R.extend_feed(spark, _stored(spark, tables, CONFIRMED), R.latest_reports(records), records)


def merge_reports_into_series(spark: SparkSession, tables: str) -> DataFrame:
    """Store the long confirmed series, merge the latest confirmed reports into it, return the table."""
    folder = work_folder(spark, "merge_reports_into_series")
    series = R.long_series(spark, _stored(spark, tables, CONFIRMED))
    replace_parts(series, folder, ["day"], part_names(series, ["day"]))
    updates = _latest(spark, tables).filter(F.col("feed") == "confirmed").select(*ID_COLUMNS, "day", F.col("count").alias("Confirmed"))
    merge_into_series(updates, folder, [*ID_COLUMNS, "day"], "Confirmed", "day")
    return read_parts(spark, folder).select("loc_id", *ID_COLUMNS, "day", "Confirmed")


# The report log (streaming)


def _report_log(spark: SparkSession, tables: str) -> tuple[str, str]:
    """The folder and file pattern to stream the report log from, be it one file or a folder of part files."""
    path = table_path(tables, REPORTS)
    files = spark.read.schema(REPORT_SCHEMA).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].endswith(f"/{REPORTS}.parquet")
    return (tables, f"{REPORTS}.parquet") if single else (path, "*.parquet")


def _ingest(spark: SparkSession, tables: str) -> str:
    folder = work_folder(spark, "report_ingest")
    query = SR.start_report_ingest(
        spark, *_report_log(spark, tables), f"{folder}/records", f"{folder}/quarantine", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return folder


def report_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the report log into a table of typed, de-duplicated valid records."""
    return SR.ingested_records(spark, f"{_ingest(spark, tables)}/records")


def report_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the report log and return the quarantined messages with their reason."""
    return SR.quarantined_messages(spark, f"{_ingest(spark, tables)}/quarantine")


_LATEST_COLUMNS = [*ID_COLUMNS, "feed", "day", "count", "report_id", "received_at", "n_versions"]


def latest_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the report log into the table of current counts per location, feed and day."""
    folder = work_folder(spark, "latest_reports")
    query = SR.start_latest_reports(
        spark, *_report_log(spark, tables), f"{folder}/table", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return SR.current_counts(spark, f"{folder}/table").select(*_LATEST_COLUMNS)


def latest_reports_watermarked(spark: SparkSession, tables: str) -> DataFrame:
    """Current counts per location, feed and day with a three-day lateness limit; later records are kept aside."""
    folder = work_folder(spark, "latest_reports_watermarked")
    query = SR.start_latest_reports_watermarked(
        spark, *_report_log(spark, tables), f"{folder}/table", f"{folder}/late", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return SR.current_counts(spark, f"{folder}/table").select(*_LATEST_COLUMNS)
