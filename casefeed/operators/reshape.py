"""Wide to long: one row per cell of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefeed.functions.literals import string_array
from casefeed.sources.feeds import WideFeed


def header_array(headers) -> F.Column:
    """The day headers as one literal array (folded to a constant by the optimizer)."""
    return string_array(headers)


def unpivot_series(feed: WideFeed, value_name: str = "value") -> DataFrame:
    """Every cell becomes a row: loc_id, day_pos, header and the cell value.

    Null and zero cells are kept. The explode is a narrow per-row operation,
    so the long form is produced without any shuffle.
    """
    cells = feed.df.select(
        F.col("row_pos").alias("loc_id"),
        F.posexplode("counts").alias("day_pos", value_name),
    )
    return cells.select(
        "loc_id",
        F.col("day_pos").cast("int").alias("day_pos"),
        F.get(header_array(feed.headers), F.col("day_pos")).alias("header"),
        F.col(value_name),
    )
