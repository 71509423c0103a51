"""Find hard negatives: rows of another label that are almost as close to an anchor as its positives.

Anchors and candidates are packed into tiles of whole-number vectors. Each anchor tile meets each
candidate tile once for the positives and once for the negatives, and their inner products come from
Strassen's recursive multiplication, which is exact for whole numbers. Of every tile only the
best few rows per anchor go on, as short sorted lists that merge in any order; Spark merges those
of different tasks. A task holds a few tiles, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casefeed.session import settle

#: Components are multiplied by this and rounded down.
SCALE = 256
_TILE = 1024
#: Tiles with a side of this length or less are multiplied directly.
_DIRECT = 32
#: Anchor tiles whose lists a task keeps before it sends them on.
_HELD = 16
#: A score and a place in a tile share 63 bits.
_PLACE_BITS = 10
_NOTHING = np.iinfo(np.int64).min

_TILE_COLUMNS = {"ids": "binary", "labels": "binary", "vectors": "binary", "positive_ids": "binary", "positive_scores": "binary"}


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 tiles, by seven products of half the size instead of eight."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= _DIRECT:
        return a @ b
    if m % 2 or k % 2:
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
    if k % 2 or n % 2:
        b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _padded(lists: list, width: int, fill: float) -> np.ndarray:
    out = np.full((len(lists), width), fill)
    for i, values in enumerate(lists):
        out[i, : len(values)] = values
    return out


def _tiles(rows: DataFrame) -> DataFrame:
    """Pack (vec_id, label, embedding, positives) into tiles in order of vec_id; ``positives`` are (score, id)."""

    def pack(batches):
        for batch in batches:
            order = np.argsort(batch.column("vec_id").to_numpy(), kind="stable")
            for start in range(0, len(order), _TILE):
                part = batch.take(pa.array(order[start : start + _TILE]))
                vectors = part.column("embedding").to_pylist()
                vectors = np.floor(_padded(vectors, max(map(len, vectors)), 0.0) * SCALE)
                if np.abs(vectors).max(initial=0) >= 1 << 40:
                    raise ValueError("a vector has components too large to be multiplied exactly")
                positives = part.column("positives").to_pylist()
                most = max(map(len, positives))
                ids = np.zeros((len(part), most), dtype=np.int64)
                scores = np.full((len(part), most), _NOTHING, dtype=np.int64)
                for i, found in enumerate(positives):
                    for j, one in enumerate(found):
                        scores[i, j], ids[i, j] = one["score"], one["id"]
                cells = (part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors.astype(np.int64), ids, scores)
                yield pa.record_batch([pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in cells], list(_TILE_COLUMNS))

    return settle(rows.mapInArrow(pack, ", ".join(f"{c} {t}" for c, t in _TILE_COLUMNS.items())))


class _Tile:
    """A tile as a row of a batch holds it."""

    def __init__(self, batch: pa.RecordBatch, row: int, prefix: str):
        def numbers(name: str) -> np.ndarray:
            return np.frombuffer(batch.column(prefix + name)[row].as_buffer(), dtype=np.int64)

        self.ids, self.labels = numbers("ids"), numbers("labels")
        self.vectors, self.positive_ids, self.positive_scores = (
            numbers(name).reshape(len(self.ids), -1) for name in ("vectors", "positive_ids", "positive_scores")
        )


def _scores(anchors: _Tile, others: _Tile) -> np.ndarray:
    """Inner products of all anchors with all others; a shorter vector goes on with zeros."""
    width = max(anchors.vectors.shape[1], others.vectors.shape[1])
    a, b = (np.pad(t.vectors, ((0, 0), (0, width - t.vectors.shape[1]))) for t in (anchors, others))
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * width
    if largest >= 1 << (62 - _PLACE_BITS):
        raise ValueError("vectors have components too large to be multiplied exactly")
    return multiply(a, b.T)


def _first_below(keys: np.ndarray, highest: np.ndarray, n: int) -> np.ndarray:
    """Of each row's ascending keys, the ``n`` last that are at most ``highest``, the last first."""
    end = (keys <= highest[:, None]).sum(axis=1)
    place = end[:, None] - 1 - np.arange(n)
    return np.where(place >= 0, np.take_along_axis(keys, np.maximum(place, 0), axis=1), _NOTHING)


def _best(anchors: _Tile, others: _Tile, n: int, window: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``n`` best others for each anchor, or for each anchor's positive if there is a window."""
    # One key orders by score, then by the smaller id, as a tile's rows ascend by id.
    places = np.int64((1 << _PLACE_BITS) - 1) - np.arange(len(others.ids))
    keys = (_scores(anchors, others) << _PLACE_BITS) + places
    same = anchors.labels[:, None] == others.labels
    if window is None:
        keys[~same | (anchors.ids[:, None] == others.ids)] = _NOTHING
        limits = [(np.full(len(keys), _NOTHING + 1), np.full(len(keys), -(_NOTHING + 1)))]
    else:
        keys[same] = _NOTHING
        limits = [
            (-(-window[0] * p // 100) << _PLACE_BITS, ((window[1] * p // 100 + 1) << _PLACE_BITS) - 1)
            # The window of a negative score is empty, and so is that of a place without a positive.
            for p in np.maximum(anchors.positive_scores, -1).T
        ]
    keys.sort(axis=1)
    found = np.stack([np.where((k := _first_below(keys, high, n)) >= low[:, None], k, _NOTHING) for low, high in limits], axis=1)
    ids = others.ids[np.minimum((1 << _PLACE_BITS) - 1 - (found & ((1 << _PLACE_BITS) - 1)), len(others.ids) - 1)]
    return np.where(found == _NOTHING, _NOTHING, found >> _PLACE_BITS), ids


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two sets of short lists, as many as each has."""
    scores, ids = (np.concatenate(pair, axis=2) for pair in zip(a, b))
    order = np.lexsort((ids, ~scores))[:, :, : a[0].shape[2]]
    return np.take_along_axis(scores, order, axis=2), np.take_along_axis(ids, order, axis=2)


def _nearest(anchors: DataFrame, others: DataFrame, n: int, window: tuple[int, int] | None = None) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score, rank) of the best rows for each anchor or positive."""

    def lists(anchor: _Tile, best: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        scores, ids = best
        row, column, place = np.nonzero(scores != _NOTHING)
        if window is None:
            positives = [pa.nulls(len(row), pa.int64())] * 2
        else:
            positives = [pa.array(c[row, column]) for c in (anchor.positive_ids, anchor.positive_scores)]
        cells = [pa.array(anchor.ids[row]), *positives, pa.array(ids[row, column, place]), pa.array(scores[row, column, place])]
        return pa.record_batch(cells, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[_Tile, tuple]] = {}
        for batch in batches:
            for i in range(len(batch)):
                anchor = _Tile(batch, i, "a_")
                key, best = anchor.ids.tobytes(), _best(anchor, _Tile(batch, i, "b_"), n, window)
                if key not in held and len(held) == _HELD:
                    yield from (lists(*one) for one in held.values())
                    held.clear()
                held[key] = (anchor, _merged(held[key][1], best) if key in held else best)
        yield from (lists(*one) for one in held.values())

    # Each row of these tables is a tile, so this pairs blocks of anchors with blocks of candidates.
    tiles = anchors.toDF(*(f"a_{c}" for c in _TILE_COLUMNS)).crossJoin(others.toDF(*(f"b_{c}" for c in _TILE_COLUMNS)))
    found = tiles.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long")
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) without the rows that lack one of these or have a component that is no finite number.

    Of rows that share a vec_id the one with the greatest label, then vector, stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    columns = [F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")]
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(*columns).alias("row"))
    return rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For anchors and their positives, the closest rows of another label that are clearly less close.

    ``vectors`` has vec_id, label (whole numbers) and embedding; others are ignored. Rows whose vec_id is
    divisible by ``every`` are anchors. A score is the inner product of two vectors, their components
    multiplied by 256 and rounded down. An anchor's positives are the ``positives`` best other rows of
    its label. Each gets the ``negatives`` best rows of other labels whose score is within ``window`` percent of its
    own. Equal scores are ordered by the smaller vec_id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    See ``usable_vectors`` for rows that take no part. A vector shorter than another counts as if it
    went on with zeros. An anchor without positives, or a positive without rows in its window, gives no row.
    Components in the millions fail the job, since their products would not be exact.
    """
    nobody = F.array().cast("array<struct<score: long, id: long>>")
    rows = settle(usable_vectors(vectors))
    others = _tiles(rows.withColumn("positives", nobody))
    anchors = rows.where(F.col("vec_id") % every == 0)
    parts = max(1, -(-anchors.count() // _TILE))  # whole tiles, as the anchors lie scattered
    near = _nearest(_tiles(anchors.withColumn("positives", nobody).repartition(parts)), others, positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    anchors = anchors.join(near, anchors["vec_id"] == near["anchor_id"]).select("vec_id", "label", "embedding", "positives")
    found = _nearest(_tiles(anchors.repartition(parts)), others, negatives, window)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
