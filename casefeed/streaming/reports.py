"""Streaming jobs over the report log, none of which keeps state in memory.

* `start_report_ingest`: types every message, drops redeliveries by
  report_id, appends valid records to a table and rejected ones, with their
  reason, to a quarantine table. A redelivery repeats its message whole, so it is
  looked for among the records landed for the day that it was received.
* `start_latest_reports`: the current count per (location, feed, day). Records
  land by feed and day, and each micro-batch reduces anew the feeds and days it
  touched, so the table never depends on batching or on a batch being run again.
* `start_latest_reports_watermarked`: the same, but a record counts only if
  received before 00:00 UTC of its day + 4 days. Later ones are kept aside, so
  what is reduced for a day is complete, and stays as it is, from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casefeed.plans.reports import classify_reports, deadline_of, latest_reports
from casefeed.sources.feeds import ID_COLUMNS
from casefeed.sources.reports import read_reports_stream
from casefeed.streaming.tables import land_batch, landed_before, part_names, read_landed, read_parts, replace_parts

VALID_COLUMNS = ["report_id", "feed", *ID_COLUMNS, "day", "count", "received_at"]
RECORD_SCHEMA = (
    "report_id bigint, feed string, province_state string, country_region string, "
    "lat double, lon double, day date, count bigint, received_at timestamp"
)
QUARANTINE_SCHEMA = "report_id bigint, reason string, raw_date string, raw_count string"
LATEST_SCHEMA = (
    "province_state string, country_region string, lat double, lon double, "
    "count bigint, report_id bigint, received_at timestamp, n_versions bigint, feed string, day date"
)


#: How records land for the current counts, and how those are stored.
_FEED_DAY = ["feed", "day"]
_RECEIVED = "received_day"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_report_ingest(
    spark: SparkSession,
    source_folder: str,
    file_glob: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Land valid records and quarantined messages of the report log (see module doc)."""
    typed = classify_reports(read_reports_stream(spark, source_folder, file_glob, max_files))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["report_id"]).withColumn(_RECEIVED, F.to_date("received_at"))
        batch.persist()
        days = part_names(batch, [_RECEIVED]) if batch_id else []
        valid = batch.filter(F.col("reason").isNull()).select(*VALID_COLUMNS, _RECEIVED)
        rejected = batch.filter(F.col("reason").isNotNull()).select(
            "report_id", "reason", F.col("report_date").alias("raw_date"), F.col("count_text").alias("raw_count"), _RECEIVED
        )
        for rows, path in ((valid, table_path), (rejected, quarantine_path)):
            before = landed_before(spark, path, days, batch_id)
            new = rows if before is None else rows.join(before.select("report_id"), "report_id", "left_anti")
            land_batch(new, path, [_RECEIVED], batch_id)
        batch.unpersist()

    writer = typed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def ingested_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The valid records that were ingested."""
    return read_landed(spark, table_path, RECORD_SCHEMA).drop(_RECEIVED)


def quarantined_messages(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected messages with their reason."""
    return read_landed(spark, quarantine_path, QUARANTINE_SCHEMA).drop(_RECEIVED)


def _keep_latest(records: DataFrame, table_path: str, checkpoint_path: str, late_path: str | None = None, in_time: Column | None = None):
    """Writer that lands records and brings the current counts of the feeds and days they touch up to date."""
    spark, landed = records.sparkSession, f"{table_path}/records"

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        timely = batch if in_time is None else batch.filter(in_time)
        if in_time is not None:
            land_batch(batch.filter(~in_time), late_path, _FEED_DAY, batch_id)
        land_batch(timely, landed, _FEED_DAY, batch_id)
        touched = part_names(timely, _FEED_DAY)
        if touched:
            known = read_landed(spark, landed, RECORD_SCHEMA, touched).dropDuplicates(["report_id"])
            replace_parts(latest_reports(known), table_path, _FEED_DAY, touched)
        batch.unpersist()

    return records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)


def _valid_stream(spark: SparkSession, source_folder: str, file_glob: str, max_files: int | None = None) -> DataFrame:
    typed = classify_reports(read_reports_stream(spark, source_folder, file_glob, max_files))
    return typed.filter(F.col("reason").isNull()).select(*VALID_COLUMNS)


def start_latest_reports(
    spark: SparkSession,
    source_folder: str,
    file_glob: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the latest count per (location, feed, day) in a table updated in place."""
    records = _valid_stream(spark, source_folder, file_glob, max_files)
    return _trigger(_keep_latest(records, table_path, checkpoint_path), available_now, interval).start()


def start_latest_reports_watermarked(
    spark: SparkSession,
    source_folder: str,
    file_glob: str,
    table_path: str,
    late_path: str,
    checkpoint_path: str,
    late_days: int = 3,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the latest count among the records that arrived in time, and those that came too late aside."""
    records = _valid_stream(spark, source_folder, file_glob, max_files)
    in_time = F.col("received_at") < deadline_of(F.col("day"), late_days)
    return _trigger(_keep_latest(records, table_path, checkpoint_path, late_path, in_time), available_now, interval).start()


def current_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current count per (location, feed, day)."""
    return read_parts(spark, table_path, schema=LATEST_SCHEMA)


def late_records(spark: SparkSession, late_path: str) -> DataFrame:
    """Valid records that came too late, each once."""
    return read_landed(spark, late_path, RECORD_SCHEMA).dropDuplicates(["report_id"])
