"""Joins whose small side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefeed.session import settle

#: Most rows of a key list that is sent to every executor (8 to 16 MB of ids).
BROADCAST_ROWS = 1_000_000


def measured(keys: DataFrame) -> DataFrame:
    """A settled list of keys, marked for broadcast if it is short."""
    keys = settle(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one column of ``ids``.

    The ids are counted first: a short list is broadcast, so the texts stay where
    they are, and a long one is joined by shuffle. Rows without a doc_id stay.
    """
    ids = measured(ids.toDF("_id").where("_id is not null").distinct())
    return docs.join(ids, docs["doc_id"] == ids["_id"], "left_anti")
