"""Checking a CSV delivery of a feed record by record before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefeed.functions.cleaning import null_tokens
from casefeed.sources.feeds import csv_layout, feed_reader, quoted, with_row_position

# Spark keeps the text of a record here when its fields do not fit the header.
_MISFIT = "_corrupt_record"


def delivery_records(spark: SparkSession, path: str, name_column: str = "province_state") -> DataFrame:
    """One row per record: position, number of fields, whether that fits the header, and the name as read.

    Line breaks inside quotes belong to their record. Only records that do not
    fit the header have their fields counted: the commas left when quoted parts are cut out.
    """
    options = csv_layout(spark, path)
    header = feed_reader(spark, "csv", options).load(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, _MISFIT]])
    raw = with_row_position(feed_reader(spark, "csv", {**options, "columnNameOfCorruptRecord": _MISFIT}).schema(schema).load(path), "csv")
    bare = F.regexp_replace(_MISFIT, '"[^"]*"', "")
    commas = F.length(bare) - F.length(F.replace(bare, F.lit(",")))
    fields = F.coalesce(commas + 1, F.lit(len(header)))
    return raw.select(
        F.col("row_pos").cast("bigint").alias("record_pos"),
        fields.cast("int").alias("fields"),
        F.when(fields < len(header), "short").when(fields > len(header), "long").otherwise("ok").alias("status"),
        null_tokens(quoted(name_column)).alias(name_column),
    )


def check_delivery(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Check a delivery, write the findings below the new folder `report` and return its records.

    ``report/records`` holds a row per record. ``report/verdict`` holds one row for
    the whole delivery: refused if any record is longer than the header, and the
    position of the first such record. Loaders read the verdict first.
    """
    delivery_records(spark, path).write.parquet(f"{report}/records")
    records = spark.read.parquet(f"{report}/records")
    first = records.where("status = 'long'").agg(F.min("record_pos").alias("first_long_record"))
    first.select(F.col("first_long_record").isNotNull().alias("refused"), "first_long_record").write.parquet(f"{report}/verdict")
    return records
