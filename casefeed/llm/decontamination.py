"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, which
MinHash cannot see. So items are partitioned by size, and for each partition
every document is looked at in overlapping windows about as long as the items of
that partition. An item and the window that holds it share some of their
minimum hashes almost surely (recall over 0.99 for items held to three quarters).
The smallest items have too few shingles for that and are looked up by shingles of
their own, so many that a document with three quarters of the item holds one of them.
They are those that the fewest items share, so a common phrase leads to no item.
Candidates are then verified by exact containment of their shingles.

Tasks over documents carry two bit maps of fixed size, made from the items'
signatures and shingles; only what passes them leaves the task and is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.joins import without_ids
from casefeed.llm.words import PLAIN, find_words, mix, shingle_hashes, text_slices
from casefeed.session import settle

SHINGLE = 5
#: Share of an item's shingles, in percent, that a document must hold.
CONTAINED = 75
#: Minimum hashes per signature.
HASHES = 48
#: Shingles in the smallest block; the first size partition holds items up to this size, which are looked up.
_BLOCK = 32
_BITS = 24
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _signature_keys(least: np.ndarray, level: int) -> np.ndarray:
    """One key per minimum hash [row, hash], distinct for each hash function and size partition."""
    return mix(least ^ mix(np.arange(HASHES, dtype=np.uint64) + np.uint64(1000 * (level + 1)))).astype(np.int64)


def _in_map(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    return bits[values & ((1 << _BITS) - 1)]


def index_items(items: DataFrame) -> DataFrame:
    """Per benchmark item: item_id, its size partition, distinct shingles and signature keys (none for the smallest).

    Items without words are left out; an item under five words is one shingle and
    is found only in documents that consist of it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            names = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_hashes(find_words(data, offsets, PLAIN), SHINGLE)
                for d in np.flatnonzero(np.diff(bounds)):
                    own = np.unique(hashes[bounds[d] : bounds[d + 1]])
                    level = max(0, int(np.ceil(np.log2(len(own) / _BLOCK))))
                    keys = _signature_keys((own[:, None] * _FACTORS).min(axis=0)[None], level)[0] if level else []
                    rows.append((names[first + d], level, own.astype(np.int64), keys))
            types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=columns_out)

    columns_out = ["item_id", "level", "shingles", "keys"]
    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        index, "item_id long, level int, shingles array<long>, keys array<long>"
    )


def with_lookups(index: DataFrame) -> DataFrame:
    """Indexed items, the smallest with their rarest shingles as keys: one more than a document may lack."""
    index = settle(index.withColumn("row", F.monotonically_increasing_id()))
    small = index.where("level = 0").select("row", F.explode("shingles").alias("shingle"))
    shared = small.groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    rarest = F.array_sort(F.collect_list(F.struct("items", "shingle")))
    lookups = small.join(shared, "shingle").groupBy("row").agg(rarest.alias("rarest"))
    needed = F.floor(F.size("rarest") * (100 - CONTAINED) / 100).cast("int") + 1
    lookups = lookups.select("row", F.slice("rarest", 1, needed)["shingle"].alias("lookups"))
    return settle(index.join(lookups, "row", "left").withColumn("keys", F.coalesce("lookups", "keys")).drop("row", "lookups"))


def _bit_map(values: DataFrame) -> np.ndarray:
    """Packed bits set for the low bits of all values; at most 2 ** 24 of them reach the driver."""
    low = values.toDF("v").select(F.col("v").bitwiseAND((1 << _BITS) - 1).cast("int").alias("v")).distinct()
    bits = np.zeros(1 << _BITS, dtype=bool)
    bits[low.toArrow()["v"].to_numpy()] = True
    return np.packbits(bits)


def _lookup_hits(hashes: np.ndarray, bounds: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All documents' shingles that pass the bit map, with their document numbers."""
    at = np.flatnonzero(_in_map(bits, hashes.astype(np.int64)))
    return hashes[at].astype(np.int64), np.searchsorted(bounds, at, side="right") - 1


def _window_hits(hashes: np.ndarray, bounds: np.ndarray, levels: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all documents' windows, and shingles for the smallest items, that pass the bit map, with their document numbers."""
    found, doc = _lookup_hits(hashes, bounds, bits) if 0 in levels else (np.zeros(0, dtype=np.int64),) * 2
    if not len(hashes) or not max(levels):
        return found, doc
    keys, docs, reach = [found], [doc], 1
    blocks = -(-np.diff(bounds) // _BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    doc = np.repeat(np.arange(len(blocks)), blocks)
    starts = (np.arange(first[-1]) - first[doc]) * _BLOCK + bounds[doc]
    least = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS], axis=1)
    for level in range(max(levels) + 1):
        # Windows of twice the partition's size, beginning at every block.
        same = doc[reach:] == doc[:-reach]
        grown = np.minimum(least[:-reach][same], least[reach:][same])
        least[:-reach][same] = grown
        reach *= 2
        if level and level in levels:
            found = _signature_keys(least, level)
            row, column = np.nonzero(_in_map(bits, found))
            keys.append(found[row, column])
            docs.append(doc[row])
    return np.concatenate(keys), np.concatenate(docs)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, containment) where a document holds three quarters of an item's shingles.

    Words are compared without case and punctuation. Null and empty texts hold
    nothing; repeated documents or items give one row per pair of ids; other
    columns are left out.
    """
    index = with_lookups(index_items(items))
    levels = [r[0] for r in index.select("level").distinct().collect()]
    if not levels:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("containment")).limit(0)
    maps = [_bit_map(index.select(F.explode(c))) for c in ("keys", "shingles")]
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, shingles = (np.unpackbits(m).view(bool) for m in shared.value)
        for batch in batches:
            rows = []
            names = batch.column(0)
            for start, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_hashes(find_words(data, offsets, PLAIN), SHINGLE)
                keys, doc = _window_hits(hashes, bounds, levels, signatures)
                order = np.argsort(doc, kind="stable")
                keys, doc = keys[order], doc[order]
                hit, begin = np.unique(doc, return_index=True)
                for d, own in zip(hit.tolist(), np.split(keys, begin[1:])):
                    held = hashes[bounds[d] : bounds[d + 1]].astype(np.int64)
                    held = np.unique(held[_in_map(shingles, held)])
                    if len(held):
                        rows.append((names[start + d].as_py(), np.unique(own), held))
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "keys", "held"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = settle(texts.mapInArrow(search, "doc_id long, keys array<long>, held array<long>"))
    found = found.withColumn("row", F.monotonically_increasing_id())
    keyed = index.select("item_id", "shingles", F.explode("keys").alias("key"))
    pairs = (
        found.select("row", F.explode("keys").alias("key"))
        .join(keyed.select("item_id", "key"), "key")
        .select("row", "item_id")
        .distinct()
    )
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (
        pairs.join(found.select("row", "doc_id", "held"), "row")
        .join(index.select("item_id", "shingles"), "item_id")
        .select("doc_id", "item_id", share.alias("containment"))
        .where(F.col("containment") * 100 >= CONTAINED)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    return without_ids(docs, find_items(docs, items).select("doc_id"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which items of ``benchmark`` each document holds."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items)
