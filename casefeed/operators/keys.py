"""Null-safe keyed joins through a struct key.

Struct equality treats null fields as equal, so packing the key columns into
one struct gives a null-safe equi-join (hash or sort-merge, never a nested
loop) and a single partitioning expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def large(rows: DataFrame) -> DataFrame:
    """Mark rows that the next join must not broadcast: it sorts and merges instead.

    Before a query runs, Spark estimates rows from their files' compressed size and counts an
    array as one element. It would take a feed of gigabytes for a few megabytes and gather
    it on the driver. Mark whichever side of a join grows with the number of locations.
    """
    return rows.hint("merge")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with null equal to null; the key columns appear once in the result."""
    packed = "_key"
    lhs = left.withColumn(packed, F.struct(*[F.col(k) for k in keys])).drop(*keys)
    rhs = right.withColumn(packed, F.struct(*[F.col(k) for k in keys])).drop(*keys)
    joined = lhs.join(rhs, packed, how)
    return joined.select(*[F.col(f"{packed}.{k}").alias(k) for k in keys], "*").drop(packed)
