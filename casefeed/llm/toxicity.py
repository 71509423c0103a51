"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the document's
words and the probabilities of the categories before it. In training those
probabilities come from models that did not see the document (out-of-fold), so a
later model learns how far an earlier one can be trusted on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.samples import labelled_sample
from casefeed.llm.words import PLAIN, find_words, text_slices

#: Labelled documents per class of the first category that the chain is fitted on.
TRAINING_ROWS = 3000
#: Hashed word features; the size of each model.
FEATURES = 1 << 18
FOLDS = 4


@dataclass
class Rows:
    """Documents as sets of word features: ``index[bounds[d]:bounds[d + 1]]`` belong to document d."""

    index: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the features' weights per document."""
        sums = np.concatenate([[0.0], np.cumsum(weights[self.index])])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def take(self, chosen: np.ndarray) -> Rows:
        """The documents under a mask."""
        sizes = np.diff(self.bounds)
        return Rows(self.index[np.repeat(chosen, sizes)], np.concatenate([[0], np.cumsum(sizes[chosen])]))


def word_features(data: np.ndarray, offsets: np.ndarray) -> Rows:
    """The distinct hashed words of each document; case and punctuation do not matter."""
    words = find_words(data, offsets, PLAIN)
    doc = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    both = np.unique(doc * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64))
    doc, index = np.divmod(both, FEATURES)
    return Rows(index, np.searchsorted(doc, np.arange(len(words) + 1)))


@dataclass
class LinearModel:
    """Logistic regression over word features and the probabilities of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        margin = rows.total(self.words) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_linear(rows: Rows, earlier: np.ndarray, target: np.ndarray, steps: int = 80, sparsity: float = 4e-4):
    """Fit by proximal gradient steps that leave most words without weight."""
    model = LinearModel(np.zeros(FEATURES), np.zeros(earlier.shape[1]), 0.0)
    seen, sizes, n = np.zeros(FEATURES), np.diff(rows.bounds), max(len(rows), 1)
    for _ in range(steps):
        error = (model.predict(rows, earlier) - target) / n
        slope = np.bincount(rows.index, np.repeat(error, sizes), FEATURES)
        seen += slope**2
        pace = 0.5 / (np.sqrt(seen) + 1e-4)
        moved = model.words - pace * slope
        model.words = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        model.earlier = model.earlier - 2.0 * (earlier.T @ error)
        model.bias -= 2.0 * error.sum()
    return model


def fit_chain(rows: Rows, targets: np.ndarray, texts: np.ndarray) -> list[LinearModel]:
    """One model per column of ``targets``, each fed with out-of-fold predictions of the columns before.

    ``texts`` has one number per text; rows with the same one lie in the same fold.
    """
    fold = np.unique(texts, return_inverse=True)[1] % FOLDS
    earlier, chain = np.zeros((len(rows), 0)), []
    for target in targets.T:
        chain.append(fit_linear(rows, earlier, target))
        unseen = np.zeros(len(rows))
        if len(chain) < targets.shape[1]:
            for k in range(FOLDS):
                part = fold == k
                model = fit_linear(rows.take(~part), earlier[~part], target[~part])
                unseen[part] = model.predict(rows.take(part), earlier[part])
        earlier = np.column_stack([earlier, unseen])
    return chain


def predict_chain(chain: list[LinearModel], rows: Rows) -> np.ndarray:
    """Probabilities [document, category], each fed with the ones before."""
    known = np.zeros((len(rows), 0))
    for model in chain:
        known = np.column_stack([known, model.predict(rows, known)])
    return known


def train(docs: DataFrame, labels: DataFrame, categories: list[str], per_class: int = TRAINING_ROWS):
    """Fit a chain on a bounded sample: at most ``per_class`` labelled ids per value of the last category.

    ``categories`` are 0/1 columns of ``labels`` in the order of the chain. Rows that repeat a
    text count each, and no prediction that the chain learns from has seen a copy.
    """
    sample = labelled_sample(docs, labels, [categories[-1], *categories[:-1]], per_class)
    sample = sample.withColumn("text_hash", F.xxhash64("text")).orderBy("text_hash", *categories).toArrow()
    parts = [word_features(data, offsets) for _, data, offsets in text_slices(sample["text"])]
    sizes = np.concatenate([np.diff(p.bounds) for p in parts] or [np.zeros(0, dtype=int)])
    index = np.concatenate([p.index for p in parts] or [np.zeros(0, dtype=int)])
    targets = np.column_stack([sample[c].to_numpy() for c in categories]).astype(float)
    return fit_chain(Rows(index, np.concatenate([[0], np.cumsum(sizes)])), targets, sample["text_hash"].to_numpy())


def score_toxicity(docs: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """doc_id and one probability per category for every row.

    A null or empty text has no words and gets the models' base rates; other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate(
                [np.zeros((0, len(names)))]
                + [
                    predict_chain(shared.value, word_features(data, offsets))
                    for _, data, offsets in text_slices(batch.column(1))
                ]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in scores.T)], ["doc_id", *names]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, " + ", ".join(f"{n} double" for n in names)
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probabilities of being junk and of being toxic, and the verdict ``toxic``.

    The chain runs over the two marks that ``labels`` carries: low quality first,
    then toxicity.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    categories = ["junk", "toxic"]
    chain = train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), categories)
    return score_toxicity(docs, chain, categories).withColumn("toxic", F.col("p_toxic") >= 0.5)
