"""Store tokenized documents compactly, and read them back.

Token ids are replaced by their rank in the order of frequency, so that the usual ones are
small numbers, and each rank is written in as many whole bytes as it needs. How many, one to
four, stands apart from them in control bytes of four two-bit lengths each, so a whole document
is decoded by looking its control bytes up in a table, without a step per token.

A dataset is a folder of two Parquet tables. ``documents`` has a row per document in ascending
order of doc_id: doc_id, start (tokens of all documents before it), n_tokens, control, data.
``ranks`` has the token id of each rank. Spark's own writer commits the files, so a lost or repeated
task leaves nothing half-written, and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefeed.llm.tokens import word_tokenizer
from casefeed.llm.words import text_slices
from casefeed.session import settle, work_folder

#: The four lengths less one that each control byte stands for, lowest bits first.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> np.arange(0, 8, 2, dtype=np.uint8)) & 3
_BYTES = np.arange(4, dtype=np.uint8)
#: Tokens that are coded at a time; a longer document is coded alone.
_TOKENS = 1 << 20
_KNOWN = ["doc_id", "start", "n_tokens"]


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _in_fours(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each document's control bytes begin, and the place of each number's length among theirs."""
    control = _bounds((sizes + 3) // 4)
    return control, np.arange(sizes.sum()) + np.repeat(4 * control[:-1] - _bounds(sizes)[:-1], sizes)


def encode(numbers: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of documents with ``sizes`` numbers each, all below 2 ** 32."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control, place = _in_fours(sizes)
    fours = np.zeros(4 * control[-1], dtype=np.uint8)
    fours[place] = extra
    packed = fours[0::4] | fours[1::4] << 2 | fours[2::4] << 4 | fours[3::4] << 6
    used = slice(0, int(extra.max(initial=0)) + 1)  # few vocabularies need all four
    data = numbers.view(np.uint8).reshape(-1, 4)[:, used][_BYTES[used] <= extra[:, None]]
    return _cells(packed, control), _cells(data, _bounds(extra + np.int64(1))[_bounds(sizes)])


def decode(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all documents, one after another."""
    extra = _LENGTHS[_content(control)].reshape(-1)[_in_fours(sizes)[1]]
    numbers = np.zeros((len(extra), 4), dtype=np.uint8)
    used = slice(0, int(extra.max(initial=0)) + 1)
    numbers[:, used][_BYTES[used] <= extra[:, None]] = _content(data)
    return numbers.view("<u4").reshape(-1)


def _cells(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose cells are ``data`` cut at ``bounds``, given in items."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _content(cells: pa.Array, kind: type = np.uint8) -> np.ndarray:
    """The bytes of a binary column without nulls, one cell after another, as numbers of a kind."""
    offsets = np.frombuffer(cells.buffers()[1], dtype=np.int32)[cells.offset : cells.offset + len(cells) + 1]
    return np.frombuffer((cells.buffers()[2] or b"")[offsets[0] : offsets[-1]], dtype=kind)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to about ``_TOKENS`` tokens, and the tokens of each document."""
    for batch in batches:
        sizes = batch.column("n_tokens").to_numpy()
        bounds, first = _bounds(sizes), 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _TOKENS, side="right")) - 1)
            yield batch.slice(first, last - first), sizes[first:last]
            first = last


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int, kind: type) -> DataFrame:
    """(part, doc_id, before, n_tokens, ids) in order of doc_id; ``before`` counts the tokens earlier in the part."""

    def encode_texts(batches):
        before, words = 0, word_tokenizer(tokenizer)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids, bounds = words.encode(data, offsets)
                ids = np.insert(ids.astype(kind), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                known = [batch.column(c).slice(first, len(bounds) - 1) for c in ("part", "doc_id")]
                cells = [*known, pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), _cells(ids, bounds)]
                yield pa.record_batch(cells, ["part", "doc_id", "before", "n_tokens", "ids"])
                before += int(bounds[-1])

    # Rows that share an id are put in the order of their texts' hashes, so the files are the same on every run.
    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    texts = texts.withColumn("part", F.spark_partition_id())
    return settle(texts.mapInArrow(encode_texts, "part int, doc_id long, before long, n_tokens long, ids binary"))


def _by_frequency(tokens: DataFrame, kind: type) -> np.ndarray:
    """All token ids in use, the most frequent first. There are no more than the vocabulary has."""

    def count(batches):
        totals = np.zeros(1, dtype=np.int64)
        for batch, _ in _parts(batches):
            counts = np.bincount(_content(batch.column("ids"), kind), minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], ["id", "n"])

    counted = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([row.id for row in counted.orderBy(F.desc("n"), "id").collect()], dtype=np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Tokenize all documents, end each with ``end_id``, and write them to the new folder ``path``.

    ``docs`` has the columns doc_id and text; others are ignored. Null and empty texts hold the end id
    alone. Rows without a doc_id come first; rows that share one are all written, next to each other.
    Texts of any length are encoded whole. An empty table gives a dataset without documents.
    """
    most = max(word_tokenizer(tokenizer).whole.get_vocab_size(), end_id)
    kind = np.uint16 if most < 1 << 16 else np.uint32
    tokens = _tokenized(docs, tokenizer, end_id, kind)
    ids = _by_frequency(tokens, kind)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[ids] = np.arange(len(ids))

    def write(batches):
        for batch, sizes in _parts(batches):
            coded = encode(rank_of[_content(batch.column("ids"), kind)], sizes)
            yield pa.record_batch([*(batch.column(c) for c in _KNOWN), *coded], [*_KNOWN, "control", "data"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part of the tokens
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = tokens.join(F.broadcast(parts), "part").withColumn("start", F.col("offset") + F.col("before"))
    placed = placed.select(*_KNOWN, "ids")
    placed.mapInArrow(write, "doc_id long, start long, n_tokens long, control binary, data binary").write.parquet(f"{path}/documents")
    ranks = [(rank, int(i)) for rank, i in enumerate(ids)]
    docs.sparkSession.createDataFrame(ranks, "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder's documents; ids are little-endian unsigned 32-bit numbers in one binary."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").collect()
    id_of = np.array([row.id for row in ranks], dtype="<u4")

    def read(batches):
        for batch, sizes in _parts(batches):
            ids = id_of[decode(batch.column("control"), batch.column("data"), sizes)]
            yield pa.record_batch([*(batch.column(c) for c in _KNOWN), _cells(ids, _bounds(sizes))], [*_KNOWN, "ids"])

    stored = spark.read.parquet(f"{path}/documents").select(*_KNOWN, "control", "data")
    return stored.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table ``documents`` as token files in the shared work folder, and check what they hold.

    Returns doc_id, start, n_tokens and the CRC-32 of the ids that were read back. The tokenizer lies in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = work_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
