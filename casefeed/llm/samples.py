"""Labelled samples for fitting classifiers, and the split that keeps a quarter of documents for testing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter by its id. A null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, columns: list[str], per_class: int, longest: int = 65_536
) -> DataFrame:
    """Texts with their labels, at most ``per_class`` labelled ids for each value of the first column.

    Ids are taken in the order of their hash from the documents not held out, so
    the sample is the same on every run and at most ``2 * per_class`` ids are
    broadcast. Documents over ``longest`` characters are not trained on. Rows
    with a null label in any of ``columns`` are left out; labels are 0 or 1.
    """
    known = labels.where(~held_out()).select("doc_id", *(F.col(c).cast("int") for c in columns)).dropna()
    picked = [
        known.where(F.col(columns[0]) == value).orderBy(F.xxhash64("doc_id"), *columns).limit(per_class)
        for value in (0, 1)
    ]
    ids = reduce(DataFrame.unionAll, picked).dropDuplicates(["doc_id"])
    texts = docs.where(F.char_length("text") <= longest).select("doc_id", "text")
    return texts.join(F.broadcast(ids), "doc_id").select("text", *columns)
