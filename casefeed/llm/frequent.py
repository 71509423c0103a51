"""Find the hashed keys that occur at least so many times, as a bit map of bounded size.

Keys are dealt over hash partitions, and each keeps a Misra-Gries summary of its own. The map has
a bit set for every key that is frequent enough, and for few others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Most bits of the map (64 MB); a fuller map lets more rare keys through.
MOST_BITS = 29
#: Keys that a task gathers before it sends their counts on.
_GATHERED = 1 << 21


def bucket_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The hash partition, out of 2 ** bits."""
    return (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


class Summary:
    """A Misra-Gries summary of at most ``capacity`` counters, or of any number; ``lost`` bounds what any counter lacks."""

    def __init__(self, capacity: int | None = None):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary's counters in; they wait until merging them pays."""
        self._waiting.append((keys, counts))
        self._n += len(keys)
        if self._n > max(len(self.keys), 1 << 18):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self._waiting)])
        self._waiting, self._n = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1))) if len(keys) else order
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if self.capacity is not None and len(keys) > self.capacity:
            least = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(least)
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.keys, self.counts = keys, counts


def _views(column: pa.Array, dtype: np.dtype) -> Iterator[np.ndarray]:
    """The numbers in each value of a binary column, where they lie."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return (data[start:end].view(dtype) for start, end in zip(offsets, offsets[1:]))


def counters_in(batch: pa.RecordBatch, sent: np.dtype) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash partition, keys and counts of each row. The keys are not copied, since a batch may hold all of a partition."""
    for bucket, keys, counts in zip(batch.column(0).to_pylist(), _views(batch.column(1), np.uint32), _views(batch.column(2), sent)):
        yield bucket, keys, counts.astype(np.int64)


@dataclass(frozen=True)
class FrequentKeys:
    """The bit map, shared with all tasks."""

    cells: Broadcast
    bits: int

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        """Which keys may be frequent. All frequent ones are among them."""
        cell = hashes >> np.uint64(64 - self.bits)
        bit = np.uint8(128) >> (cell & np.uint64(7)).astype(np.uint8)
        return (self.cells.value[cell >> np.uint64(3)] & bit) > 0


def frequent_keys(
    rows: DataFrame,
    hashes_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    least: int,
    bits: int,
    map_bits: int,
    capacity: dict[int, int] | None = None,
) -> FrequentKeys:
    """The keys that occur ``least`` times or more among those which ``hashes_of`` finds in the rows.

    There are 2 ** ``bits`` partitions. ``capacity`` limits their counters: a partition needs more than its
    keys' occurrences divided by ``least``. Without it all keys are counted.
    """
    sent = np.min_scalar_type(least)

    def counters(gathered: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(gathered), return_counts=True)
        counts = np.minimum(counts, least).astype(sent)  # a key that reaches the limit here is safe
        keys = (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        buckets, first = np.unique(bucket_of(hashes, bits), return_index=True)
        cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
        return pa.record_batch(
            [pa.array(buckets, pa.int32()), pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary())],
            ["bucket", "keys", "counts"],
        )

    def deal(batches):
        gathered, n = [], 0
        for hashes in hashes_of(batches):
            gathered.append(hashes)
            n += len(hashes)
            if n >= _GATHERED:
                yield counters(gathered)
                gathered, n = [], 0
        if n:
            yield counters(gathered)

    def summarise(batches):
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for bucket, keys, counts in counters_in(batch, sent):
                summary = summaries.setdefault(bucket, Summary(capacity and capacity[bucket]))
                summary.add(keys, counts)
        for bucket, summary in summaries.items():
            summary.merge()
            kept = summary.keys[summary.counts + summary.lost >= least]
            cells = np.zeros(1 << (map_bits - bits), dtype=bool)
            cells[kept >> np.uint32(32 - map_bits + bits)] = True
            yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([np.packbits(cells).tobytes()], pa.binary())], ["bucket", "cells"])

    dealt = rows.mapInArrow(deal, "bucket int, keys binary, counts binary").repartitionById(1 << bits, "bucket")
    bit_map = np.zeros(1 << (map_bits - 3), dtype=np.uint8)
    width = len(bit_map) >> bits
    for bucket, cells in dealt.mapInArrow(summarise, "bucket int, cells binary").collect():
        bit_map[bucket * width : (bucket + 1) * width] = np.frombuffer(cells, dtype=np.uint8)
    return FrequentKeys(rows.sparkSession.sparkContext.broadcast(bit_map), map_bits)
