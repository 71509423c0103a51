"""Reading wide feeds: one row per location, one cumulative column per day.

`scan_wide_feed` returns a `WideFeed`: a DataFrame with the stored row position
(`row_pos`), the four identifiers and a `counts` array holding the day cells in
stored column order, plus the day headers (taken from the schema on the
driver; they are metadata, never data rows).

Keeping a location's whole series in one array row lets every per-series
computation (differences, repairs, fits, profiles) run as a narrow map over
rows, with no shuffle of cells. Cells are exploded only where a result has
one row per cell.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefeed.functions.cleaning import MISSING_TOKENS, null_tokens
from casefeed.functions.literals import sql_ident, sql_string

# Most input files whose row offsets (a path and a number each) are broadcast; beyond it they are joined by shuffle.
BROADCAST_FILES = 50_000

# Takes what a CSV row holds beyond the header's columns.
_BEYOND = "_beyond_header"

# Identifier columns of a stored feed, in the order they lead the table.
ID_COLUMNS: tuple[str, str, str, str] = ("province_state", "country_region", "lat", "lon")


@dataclass(frozen=True)
class WideFeed:
    """A scanned feed: `df` has row_pos, the identifiers and `counts`; `headers` names the days."""

    df: DataFrame
    headers: tuple[str, ...]

    @property
    def days(self) -> int:
        return len(self.headers)


def quoted(name: str) -> Column:
    """Column reference that is safe for names holding '/', '.' or spaces."""
    return F.col(sql_ident(name))


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _count_cell(name: str, dtype: T.DataType, tokens: Sequence[str]) -> str:
    """SQL for one day cell as bigint; fails the job on a count that is not a whole number."""
    cell = sql_ident(name)
    if isinstance(dtype, T.LongType):
        return cell
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({cell} AS BIGINT)"
    fractional = f"raise_error({sql_string(f'count in column {name!r} is not a whole number')})"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        value = f"(CASE WHEN isnan({cell}) THEN NULL ELSE {cell} END)"
        return f"(CASE WHEN {value} != floor({value}) THEN {fractional} ELSE CAST({value} AS BIGINT) END)"
    if isinstance(dtype, T.DecimalType):
        return f"(CASE WHEN {cell} != floor({cell}) THEN {fractional} ELSE CAST({cell} AS BIGINT) END)"
    if isinstance(dtype, T.StringType):
        token_list = ", ".join(sql_string(t) for t in tokens)
        text = f"(CASE WHEN trim({cell}) IN ({token_list}) THEN NULL ELSE trim({cell}) END)"
        number = f"try_cast({text} AS DECIMAL(38,10))"
        not_numeric = f"raise_error({sql_string(f'count in column {name!r} is not a number')})"
        return (
            f"(CASE WHEN {text} IS NOT NULL AND {number} IS NULL THEN {not_numeric} "
            f"WHEN {number} != floor({number}) THEN {fractional} "
            f"ELSE CAST({number} AS BIGINT) END)"
        )
    raise TypeError(f"day column '{name}' has unsupported type {dtype.simpleString()}")


def _text_counts(headers: Sequence[str], tokens: Sequence[str]) -> Column:
    """All-text day cells (as in CSV) parsed by one lambda over the array of cells.

    One expression serves every column, so a feed with thousands of text
    columns does not produce thousands of copies of the parsing logic.
    """
    names = F.expr("array(" + ", ".join(sql_string(h) for h in headers) + ")")
    texts = F.expr("array(" + ", ".join(f"trim({sql_ident(h)})" for h in headers) + ")")

    def parse(text: Column, i: Column) -> Column:
        value = F.when(~text.isin(*tokens), text) if tokens else text
        return F.get(
            F.transform(
                F.array(F.struct(value.alias("t"), value.try_cast("decimal(38,10)").alias("n"))),
                lambda c: F.when(
                    c["t"].isNotNull() & c["n"].isNull(),
                    F.raise_error(F.concat(F.lit("count in column '"), F.get(names, i), F.lit("' is not a number"))),
                )
                .when(
                    c["n"] != F.floor(c["n"]),
                    F.raise_error(F.concat(F.lit("count in column '"), F.get(names, i), F.lit("' is not a whole number"))),
                )
                .otherwise(c["n"].cast("bigint")),
            ),
            0,
        )

    return F.transform(texts, parse)


def _coordinate(name: str, dtype: T.DataType, tokens: Sequence[str]) -> Column:
    cell = quoted(name)
    if isinstance(dtype, T.StringType):
        return null_tokens(F.trim(cell), tokens).cast("double")
    value = cell.cast("double")
    return F.when(~F.isnan(value), value)


def with_row_position(raw: DataFrame, fmt: str) -> DataFrame:
    """Add `row_pos`, the 0-based stored row position over all files in path order.

    Parquet exposes the row index inside each file; other formats use the
    split start and a per-split counter. The running offsets are one row per
    input file, or per split of a large CSV file, so the file listing and the
    number of tasks tell whether they are few enough to broadcast.
    """
    files = raw.inputFiles()
    splits = len(files) if fmt == "parquet" else max(len(files), raw.rdd.getNumPartitions())
    sized = F.broadcast if splits <= BROADCAST_FILES else lambda offsets: offsets
    if fmt == "parquet":
        index = F.col("_metadata.row_index")
        if len(files) <= 1:
            return raw.withColumn("row_pos", index)
        meta = raw.withColumn("_file", F.col("_metadata.file_path")).withColumn("_idx", index)
        counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        return (
            meta.join(sized(offsets), "_file")
            .withColumn("row_pos", F.col("_off") + F.col("_idx"))
            .drop("_file", "_idx", "_off")
        )
    meta = (
        raw.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_start", F.col("_metadata.file_block_start"))
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    splits = meta.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        meta.join(sized(offsets), ["_file", "_start"])
        .withColumn("row_pos", F.col("_off") + F.col("_mid") - F.col("_first"))
        .drop("_file", "_start", "_mid", "_first", "_off")
    )


def _counts(headers: Sequence[str], types: dict, tokens: Sequence[str]) -> Column:
    if all(isinstance(types[h], T.StringType) for h in headers):
        return _text_counts(headers, tokens)
    return F.expr("array(" + ", ".join(_count_cell(h, types[h], tokens) for h in headers) + ")")


def read_feed_headers(
    spark: SparkSession, path: str, fmt: str = "parquet", id_columns: Sequence[str] = ID_COLUMNS
) -> tuple[str, ...]:
    """Day headers of a stored feed: every column after the identifiers, in stored order."""
    return tuple(c for c in feed_reader(spark, fmt).load(path).columns if c not in set(id_columns))


def records_span_lines(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> bool:
    """Whether a quoted field of a CSV feed may hold a line break.

    A field that does leaves a line with an odd number of quotes, since quotes inside
    fields are doubled. The files are searched as plain lines, by many tasks.
    """
    given = {k.lower(): v for k, v in (options or {}).items()}
    if {"encoding", "charset", "escape", "linesep"} & set(given):
        return True  # lines and quotes are then not what they seem
    quotes = F.regexp_count("value", F.lit(re.escape(given.get("quote", '"') or '"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def csv_layout(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options under which large CSV files are read by several tasks, if their records allow it."""
    return {"multiLine": str(records_span_lines(spark, path, options)).lower(), **(options or {})}


def feed_reader(spark: SparkSession, fmt: str, options: dict[str, str] | None = None):
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(
            header="true",
            escape='"',
            inferSchema="false",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            maxColumns="1000000",
            multiLine="true",  # quoted names may hold line breaks; see csv_layout
        )
    return reader.options(**(options or {}))


def scan_wide_feed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    id_columns: Sequence[str] = ID_COLUMNS,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    options: dict[str, str] | None = None,
    day_slice: slice | None = None,
) -> WideFeed:
    """Read one wide feed, checking its header and typing its cells.

    `id_columns` names the four identifier columns as stored (for example
    Province/State, Country/Region, Lat, Long in CSV exports); they are
    returned under the canonical names of `ID_COLUMNS`. Every other column is
    a day. Text identifiers equal to a missing-value token become null; other
    text keeps its spaces and case. A short CSV row is filled with nulls. The
    job fails on a count that is not a whole number and on a CSV row with more
    fields than the header; header problems fail at once, naming the column.

    `day_slice` keeps only some day columns (for example the last fourteen);
    the others are then never read from storage.
    """
    if fmt == "csv":
        options = csv_layout(spark, path, options)
    raw = feed_reader(spark, fmt, options).load(path)
    columns = raw.columns
    if fmt == "csv":
        raw = feed_reader(spark, fmt, options).schema(raw.schema.add(_BEYOND, "string")).load(path)
    for name in id_columns:
        if name not in columns:
            raise ValueError(f"feed {path} has no identifier column '{name}'")
    headers = tuple(c for c in columns if c not in set(id_columns))
    if not headers:
        raise ValueError(f"feed {path} has no day columns")
    if day_slice is not None:
        headers = headers[day_slice]
        if not headers:
            raise ValueError(f"feed {path} has no day columns in {day_slice}")
    types = {f.name: f.dataType for f in raw.schema.fields}
    prov, country, lat, lon = id_columns
    positioned = with_row_position(raw, fmt)
    counts = _counts(headers, types, missing_tokens)
    if fmt == "csv":
        too_long = F.raise_error(F.lit(f"feed {path} has a row with more fields than its header"))
        counts = F.when(F.col(_BEYOND).isNull(), counts).otherwise(too_long)
    df = positioned.select(
        F.col("row_pos").cast("bigint").alias("row_pos"),
        null_tokens(quoted(prov).cast("string"), missing_tokens).alias(ID_COLUMNS[0]),
        null_tokens(quoted(country).cast("string"), missing_tokens).alias(ID_COLUMNS[1]),
        _coordinate(lat, types[lat], missing_tokens).alias(ID_COLUMNS[2]),
        _coordinate(lon, types[lon], missing_tokens).alias(ID_COLUMNS[3]),
        counts.alias("counts"),
    )
    return WideFeed(df=df, headers=headers)


def scan_table(spark: SparkSession, tables_dir: str, name: str, day_slice: slice | None = None) -> WideFeed:
    """Scan a named wide feed stored as parquet inside a folder of tables."""
    return scan_wide_feed(spark, table_path(tables_dir, name), day_slice=day_slice)
