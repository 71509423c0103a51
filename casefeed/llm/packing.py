"""Pack documents into as few fixed-size token sequences as possible.

How well lengths fit together depends only on how many documents there are of
each length, and there are no more lengths than tokens in a sequence. So the
packing is solved on that histogram, in runs of equally filled sequences, and
each document then finds its place by its length and its rank among documents
of that length. The work on the driver does not grow with the corpus.

The solver follows the linear grouping scheme. Large lengths, sorted, are cut into
groups of equal cardinality and rounded up to the largest in the group; the few
sizes left are combined into sequences by linear programming over
configurations; the actual documents take the rounded slots, wherever that fills
the sequence well; and best fit places what is left, the small documents above
all, into the gaps.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefeed.llm.tokens import word_tokenizer
from casefeed.llm.words import text_slices
from casefeed.session import checkpoint_root

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Sizes that the large lengths are rounded up to.
GROUPS = 32
#: Tokens that may stay free in a sequence filled by configuration before small documents come.
GAP = 8
#: Pieces ranked together in one task.
_BLOCK = 500_000


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Sequence contents (how many of each size) and how often to use them, by column generation.

    The linear program's solution is rounded down, so no size is used more often
    than demanded; a few items of each size may be left over.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * k):
        value = np.linalg.solve(basis.T, np.ones(k))
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            gain = np.where(sizes <= room, best[room - np.minimum(sizes, room)] + value, -1.0)
            top = int(gain.argmax())
            if gain[top] > best[room - 1] + 1e-12:
                best[room], choice[room] = gain[top], top
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        used, amount = np.linalg.solve(basis, column), np.linalg.solve(basis, demand.astype(float))
        ratio = np.where(used > 1e-9, np.maximum(amount, 0) / np.maximum(used, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = column
    amount = np.floor(np.linalg.solve(basis, demand.astype(float)) + 1e-6).astype(int)
    left, chosen = demand.copy(), []
    for column, times in zip(basis.T.round().astype(int), amount, strict=True):
        used = column > 0
        times = min(int(times), int((left[used] // column[used]).min())) if used.any() else 0
        if times > 0:
            left -= column * times
            chosen.append((column, times))
    return chosen


class Layout:
    """Runs of equally filled sequences, and which documents (by length and rank) each place takes."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, count)
        self.placed: dict[int, int] = defaultdict(int)
        self.slots: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset

    def add_run(self, room: int, first: int, count: int) -> None:
        if count:
            if not self.runs[room]:
                bisect.insort(self.rooms, room)
            self.runs[room].append((first, count))

    def put(self, length: int, room: int, first: int, count: int) -> None:
        """The next ``count`` documents of a length go to one sequence each of those from ``first`` on."""
        self.slots.append((length, self.placed[length], first, self.capacity - room))
        self.placed[length] += count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def best_fit(self, length: int, count: int) -> None:
        """Place documents of one length, each where the least room is left; open sequences for the rest."""
        while count:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                new = -(-count // (self.capacity // length))
                self.add_run(self.capacity, self.open(new), new)
                continue
            room = self.rooms[at]
            first, held = self.runs[room].pop()
            if not self.runs[room]:
                self.rooms.pop(at)
            taken = min(held, count)
            self.put(length, room, first, taken)
            self.add_run(room, first + taken, held - taken)
            self.add_run(room - length, first, taken)
            count -= taken


def plan_layout(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS, gap: int = GAP) -> Layout:
    """Lay out ``counts[length]`` documents of each length; an eighth of a sequence or less is small."""
    layout, left = Layout(capacity), counts.copy()
    if left[capacity]:
        layout.put(capacity, capacity, layout.open(int(left[capacity])), int(left[capacity]))
        left[capacity] = 0
    large = np.arange(capacity, capacity // 8, -1)
    large = large[left[large] > 0]
    if len(large):
        before = np.cumsum(left[large]) - left[large]
        group = before * groups // max(int(left[large].sum()), 1)
        _, start = np.unique(group, return_index=True)
        members = np.split(large, start[1:])
        sizes = np.array([m[0] for m in members])
        free = left.copy()
        for content, times in configurations(sizes, np.array([left[m].sum() for m in members]), capacity):
            runs: list[tuple[int, list[int]]] = [(times, [])]
            for k in np.repeat(np.arange(len(sizes)), content):
                cut = []
                for count, lengths in runs:
                    while count:  # the largest documents of the group that are still free
                        length = int(members[k][np.flatnonzero(free[members[k]])[0]])
                        taken = min(count, int(free[length]))
                        free[length] -= taken
                        cut.append((taken, [*lengths, length]))
                        count -= taken
                runs = cut
            for count, lengths in runs:
                room = capacity
                if sum(lengths) < capacity - gap:
                    continue  # rounding up cost too much here: these documents go to best fit
                first = layout.open(count)
                for length in lengths:
                    layout.put(length, room, first, count)
                    left[length] -= count
                    room -= length
                layout.add_run(room, first, count)
    for length in np.flatnonzero(left)[::-1]:
        layout.best_fit(int(length), int(left[length]))
    return layout


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and cut those longer than a sequence.

    Returns per piece: doc_id, piece (from 0), start, length, ids_crc32 (checksum of
    the ids as little-endian unsigned 32-bit numbers) and, if asked for, the ids. Each
    document ends with id 0; a null or empty text is that one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows: list[list] = [[] for _ in range(6 if keep_ids else 5)]
            names = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                for d, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        values = (names[first + d], start // capacity, start, len(piece), zlib.crc32(piece.tobytes()), piece)
                        for column, value in zip(rows, values):
                            column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names=columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if keep_ids else 5]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are checkpointed first, so ranks stay the same when tasks are
    repeated. Ranks among equal lengths are taken in blocks of bounded size.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per possible length
        counts[row["length"]] = row["count"]
    layout = plan_layout(counts, capacity)

    blocks = int(counts.sum()) // _BLOCK + 1
    salted = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = salted.groupBy("length", "_block").count()
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        salted.withColumn("_row", F.row_number().over(inside))
        .join(sizes, ["length", "_block"])
        .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
        .drop("_block", "_before", "_row")
    )

    slots = np.array(sorted(layout.slots), dtype=np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((slots[:, 0] << 48 | slots[:, 1], slots))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, slots = shared.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            kept = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], [*names, "sequence_id", "offset"]
            )

    names = pieces.columns
    schema = ranked.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(find, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The finished sequences: sequence_id and its token ids, with the documents that they hold."""
    placed = place_pieces(token_pieces(docs, tokenizer, capacity, keep_ids=True), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return place_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
