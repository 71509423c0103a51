"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts are gathered over all training rows as one dense vector per
language in each task and summed by Spark; the log-probability matrix (buckets
by languages) is the only thing broadcast. Scoring looks up a batch's n-grams in
the matrix and sums per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.samples import held_out

#: N-gram buckets; the model has this many rows whatever the corpus holds.
BUCKETS = 1 << 15
#: Characters handled in one numpy pass.
_SLICE_CHARS = 1 << 20
UNKNOWN = "und"


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1-, 2- and 3-grams of lower-cased texts as (document number, bucket) arrays.

    Each text is framed by line breaks, so no n-gram holds characters of two texts
    and a text has the same n-grams whatever lies beside it.
    """
    low = [t.lower() for t in texts]
    codes = np.frombuffer(("\n\n" + "\n\n".join(low) + "\n\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    doc = np.repeat(np.arange(len(low)), [len(t) + 2 for t in low])
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
    grams = np.concatenate([one[1:-1], two[1:], three])
    return np.tile(doc, 3), ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift


def _slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _SLICE_CHARS:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


@dataclass
class LanguageModel:
    """Languages and the log-probabilities of their n-gram buckets (rows) and priors."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior, evened out for length.

        Neighbouring n-grams overlap, so their evidence is weighed by the root of
        their number rather than the number itself. A text without a letter is ``und``
        with score 0, and so is every text if no language was learned.
        """
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for first, part in _slices(texts):
            doc, bucket = ngram_buckets(part)
            total = np.stack(
                [np.bincount(doc, self.log_prob[bucket, k], len(part)) for k in range(len(self.languages))], axis=1
            )
            counts = np.bincount(doc, minlength=len(part))[:, None]
            best = (total + self.log_prior).argmax(axis=1)
            even = total / np.sqrt(np.maximum(counts, 1)) + self.log_prior
            odds = np.exp(even - even.max(axis=1, keepdims=True))
            share = odds[np.arange(len(part)), best] / odds.sum(axis=1)
            for i, text in enumerate(part):
                if any(map(str.isalpha, text)):
                    names[first + i], scores[first + i] = self.languages[best[i]], share[i]
        return names, scores


def train(rows: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows with a text and a language (columns ``text`` and ``lang``).

    Every task sends one count vector per language it met, so what reaches the
    driver is bounded by languages times buckets. No rows give an empty model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            lang, texts = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1).to_pylist()
            for first, part in _slices(texts):
                doc, bucket = ngram_buckets(part)
                names, code = np.unique(lang[first : first + len(part)].astype(str), return_inverse=True)
                both = np.bincount(code[doc] * BUCKETS + bucket, minlength=len(names) * BUCKETS)
                for k, name in enumerate(names.tolist()):
                    sums[name] = sums.get(name, 0) + both[k * BUCKETS : (k + 1) * BUCKETS]
                    docs[name] = docs.get(name, 0) + int((code == k).sum())
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(used) + 1)),
                    pa.array(np.append(used, -1).astype(np.int32)),
                    pa.array(np.append(counts[used], docs[name]).astype(np.int64)),
                ],
                ["lang", "bucket", "n"],
            )

    counted = (
        rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    code = np.searchsorted(languages, counted["lang"].to_pylist()) if languages else np.zeros(0, dtype=int)
    bucket, n = counted["bucket"].to_numpy(), counted["n"].to_numpy()
    matrix, prior = np.full((BUCKETS, len(languages)), smoothing), np.ones(len(languages))
    grams = bucket >= 0
    matrix[bucket[grams], code[grams]] += n[grams]
    prior[code[~grams]] += n[~grams]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)), np.log(prior / prior.sum()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row; a null text is ``und``; other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(pc.fill_null(batch.column(1), "").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
