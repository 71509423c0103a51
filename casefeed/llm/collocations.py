"""Find the phrases of each language whose words occur together far more often than apart.

Phrases that occur at least ``least`` times are found in two passes over the texts. In the
first, the hashes of all phrases are dealt over hash partitions, and each partition keeps a
Misra-Gries summary: counters that lose the same amount together whenever there are too many.
With more counters than the partition's occurrences divided by ``least``, no phrase that is
frequent enough can lose its counter, wherever its occurrences lie. The survivors become
a bit map of bounded size. The second pass counts exactly the phrases that the bit map lets
through; what it lets through by chance is counted as well and then found too rare.
Memory is bounded by the partition's share of the texts, not by the number of distinct phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefeed.llm.frequent import MOST_BITS, FrequentKeys, bucket_of, frequent_keys
from casefeed.llm.words import find_words, mix, text_slices, word_bytes
from casefeed.session import settle

#: Phrases never run across these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text whose phrases one hash partition answers for. A task is handed their counts in one piece.
_PARTITION_BYTES = 16 << 20
#: Bytes of text taken at a time.
_SLICE_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_IN_WORDS = word_bytes(punctuation=True)
_IN_WORDS[list(BREAKS)] = False
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(BREAKS)] = True


class _Phrases:
    """The phrases of some texts: for each length, the first words' places and the phrases' hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int):
        self.words = words = find_words(data, offsets, _IN_WORDS)
        self.text_of = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        piece = np.cumsum(_BREAKS[data], dtype=np.int32)[words.start] + self.text_of
        at = np.arange(len(words.start))
        hashes = mix(words.hashes ^ languages[self.text_of])
        self.by_length = [(at, hashes)]
        for more in range(1, longest):
            inside = at + more < len(piece)
            at, hashes = at[inside], hashes[inside]
            inside = piece[at + more] == piece[at]
            at, hashes = at[inside], hashes[inside]
            hashes = mix(hashes * _FACTOR + words.hashes[at + more])
            self.by_length.append((at, hashes))

    def hashes(self) -> np.ndarray:
        return np.concatenate([hashes for _, hashes in self.by_length])


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as they are, but a very long one in several pieces, cut where no phrase runs on."""
    if len(offsets) > 2 or len(data) <= 2 * _SLICE_BYTES:
        yield data, offsets
        return
    breaks = np.append(np.flatnonzero(_BREAKS[data]) + 1, len(data))
    start = 0
    while start < len(data):
        end = int(breaks[min(np.searchsorted(breaks, start + _SLICE_BYTES), len(breaks) - 1)])
        yield data[start:end], np.array([0, end - start])
        start = end


def _phrases_of(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[int, _Phrases, pa.RecordBatch]]:
    """The phrases of each slice of texts, the slice's first row and its batch (text, lang, code)."""
    for batch in batches:
        codes = batch.column("code").to_numpy().view(np.uint64)
        for first, data, offsets in text_slices(batch.column("text"), _SLICE_BYTES):
            for piece in _pieces(data, offsets):
                yield first, _Phrases(*piece, codes[first : first + len(offsets) - 1], longest), batch


def _occurrences(texts: DataFrame, longest: int, bits: int) -> DataFrame:
    """(lang, bucket, n): words of each language, and phrase occurrences of each hash partition."""

    def count(batches):
        buckets, languages = np.zeros(1 << bits, dtype=np.int64), {}
        for first, phrases, batch in _phrases_of(batches, longest):
            buckets += np.bincount(bucket_of(phrases.hashes(), bits), minlength=1 << bits)
            names = batch.column("lang").slice(first, len(phrases.words)).to_pylist()
            for name, n in zip(names, np.diff(phrases.words.bounds).tolist()):
                languages[name] = languages.get(name, 0) + n
        used = np.flatnonzero(buckets)
        rows = [*languages, *[None] * len(used)], [*[None] * len(languages), *used.tolist()]
        amounts = [*languages.values(), *buckets[used].tolist()]
        yield pa.record_batch([pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int32()), pa.array(amounts, pa.int64())], ["lang", "bucket", "n"])

    found = texts.mapInArrow(count, "lang string, bucket int, n long")
    return settle(found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def _joined(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings ``buffer[start:end]``."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    body = buffer[np.arange(offsets[-1], dtype=np.int32) + np.repeat((start - offsets[:-1]).astype(np.int32), sizes)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body)).cast(pa.string())


def _spaced(phrases: _Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The words in lower case, each followed by one space, and where each begins."""
    words = phrases.words
    sizes = words.end - words.start + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    take = np.arange(begin[-1], dtype=np.int32) + np.repeat((words.start - begin[:-1]).astype(np.int32), sizes)
    text = np.append(words.data, np.uint8(0x20))[take]
    text[(text >= 65) & (text <= 90)] += 32
    text[begin[1:] - 1] = 0x20
    return text, begin


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words with ``least`` occurrences or more, and the words per language.

    ``docs`` has the columns text and lang. Returns (lang, length, phrase, n) and (lang, n), both settled.
    Occurrences are counted within one language and may overlap.
    """
    language = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text <> ''").select("text", language.alias("lang"), F.xxhash64(language).alias("code"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, (size // _PARTITION_BYTES).bit_length())
    occurrences = _occurrences(texts, longest, bits)
    masses = dict(occurrences.where("bucket is not null").select("bucket", "n").collect())
    map_bits = min(MOST_BITS, max(bits + 10, (sum(masses.values()) // 4).bit_length()))

    def hashes_of(batches):
        return (phrases.hashes() for _, phrases, _ in _phrases_of(batches, longest))

    capacity = {bucket: n // least + 1 for bucket, n in masses.items()}
    known: FrequentKeys = frequent_keys(texts, hashes_of, least, bits, map_bits, capacity)

    def count(batches):
        for first, phrases, batch in _phrases_of(batches, longest):
            text, begin = _spaced(phrases)
            names = batch.column("lang")
            for length, (at, hashes) in enumerate(phrases.by_length, 1):
                held = known.hold(hashes)
                _, index, counts = np.unique(hashes[held], return_index=True, return_counts=True)
                at = at[held][index]
                yield pa.record_batch(
                    [names.take(pa.array(first + phrases.text_of[at])), pa.array(np.full(len(at), length, dtype=np.int32)),
                     _joined(text, begin[at], begin[at + length] - 1), pa.array(counts.astype(np.int64))],
                    ["lang", "length", "phrase", "n"],
                )

    counted = texts.mapInArrow(count, "lang string, length int, phrase string, n long")
    counted = counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return settle(counted), occurrences.where("lang is not null").select("lang", "n")


def _part(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def _scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words with the counts around its weakest cut, and its score there."""
    words = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("length") - 1),
        lambda k: F.struct(k.alias("k"), _part(words, F.lit(1), k).alias("left"), _part(words, k + 1, F.col("length") - k).alias("right")),
    )
    cut = phrases.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals hold the products exactly; a phrase is never more frequent than its parts, so the score fits a long.
    a, l, r = (f"cast({c} as decimal(15,0))" for c in "alr")
    cut = cut.withColumn("score", F.expr(f"(1000000 * ({a} * {a})) div ({l} * {r})"))
    weakest = cut.groupBy("lang", "length", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "length", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(phrases: DataFrame, longest: int, percent: int) -> DataFrame:
    """(lang, phrase) of the phrases that lie in a longer one with at least ``percent`` of their occurrences."""
    words = F.split("phrase", " ")
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("length") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda at: _part(words, at, size)),
        )
    )
    inside = phrases.where("length > 2").select("lang", F.explode(parts).alias("phrase"), F.col("n").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return inside.join(phrases, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language.

    ``docs`` has the columns text and lang; others are ignored. Letters A-Z count as a-z. A phrase
    scores a million times a * a / (l * r), rounded down: a is its count, l and r are those of
    its two parts at the cut where that is least. Phrases go if a longer frequent phrase around
    them has ``absorbed`` percent of their occurrences. Ties go to the more frequent phrase, then to
    the first in the order of its bytes. Returns lang, rank, phrase, a, l, r, n (words of the language), score.

    A null text is empty, a null lang is ``und``, and repeated rows count as often as they occur. Texts
    of any length are taken whole. A table without texts gives no rows.
    """
    phrases, words = frequent_phrases(docs, longest, least)
    scored = _scored(phrases).join(_absorbed(phrases, longest, absorbed), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: rank them in parts first, and only the best of each part together.
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= best)
    return scored.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words per language of the table ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
