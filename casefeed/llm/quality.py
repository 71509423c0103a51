"""Quality scores from a byte-level convolutional network in numpy.

Filters of a few bytes run over the whole document. Their strongest responses in
overlapping chunks are averaged over all chunks and turned into one probability,
so length does not matter and no part is left out. The network is fitted on the
driver on a bounded sample of labelled documents and scores batches in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.samples import held_out, labelled_sample
from casefeed.llm.words import text_slices

#: Labelled documents per class that the network is fitted on.
TRAINING_ROWS = 1500
#: A document counts as good from this score on.
GOOD = 0.7
_WIDTH, _STRIDE, _FILTERS = 6, 2, 8
#: Half a chunk in bytes; each chunk is two neighbouring halves.
_HALF = 256
_SCORE_BYTES = 1 << 20


class ByteNetwork:
    """One convolution over bytes, max-pooling by chunk, and a logistic unit on the mean."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (_WIDTH, 256, _FILTERS)).astype(np.float32),
            "bias": np.zeros(_FILTERS, dtype=np.float32),
            "out": rng.normal(0, 0.5, _FILTERS).astype(np.float32),
            "out_bias": np.zeros(1, dtype=np.float32),
        }
        self.weights["filters"][:, 0] = 0  # padding

    @staticmethod
    def lay_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pad each document with zeros to whole half chunks; also the half chunks' bounds per document."""
        sizes = np.diff(offsets)
        halves = -(-(sizes + _WIDTH) // _HALF)
        bounds = np.concatenate([[0], np.cumsum(halves)])
        padded = np.zeros(bounds[-1] * _HALF + _WIDTH, dtype=np.uint8)
        padded[np.arange(len(data)) + np.repeat(bounds[:-1] * _HALF - offsets[:-1], sizes)] = data
        return padded, bounds

    def respond(self, padded: np.ndarray) -> np.ndarray:
        """Filter responses [half chunk, position, filter]."""
        n = len(padded) - _WIDTH
        total = np.take(self.weights["filters"][0], padded[0:n:_STRIDE], axis=0)
        for k in range(1, _WIDTH):
            total += np.take(self.weights["filters"][k], padded[k : n + k : _STRIDE], axis=0)
        return total.reshape(-1, _HALF // _STRIDE, _FILTERS)

    def pool(self, halves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per chunk the stronger half's response, which half that was, and the chunks' bounds per document."""
        counts = np.diff(bounds)
        chunks = np.maximum(counts - 1, 1)
        starts = np.concatenate([[0], np.cumsum(chunks)])
        first = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], chunks)
        second = first + np.repeat(counts > 1, chunks)
        later = halves[second] > halves[first]
        return np.maximum(halves[first], halves[second]), np.where(later, second[:, None], first[:, None]), starts

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document lying in ``data``."""
        padded, bounds = self.lay_out(data, offsets)
        step = _SCORE_BYTES // _HALF
        halves = np.concatenate(
            [
                self.respond(padded[a * _HALF : min(a + step, bounds[-1]) * _HALF + _WIDTH]).max(axis=1)
                for a in range(0, bounds[-1], step)
            ]
        )
        chunks, _, starts = self.pool(halves, bounds)
        mean = np.add.reduceat(np.maximum(chunks + self.weights["bias"], 0), starts[:-1]) / np.diff(starts)[:, None]
        return 1 / (1 + np.exp(-(mean @ self.weights["out"] + self.weights["out_bias"]).astype(float)))

    def gradients(self, data: np.ndarray, offsets: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict:
        """Gradients of the weighted log loss over a few documents."""
        padded, bounds = self.lay_out(data, offsets)
        responses = self.respond(padded)
        peak = responses.argmax(axis=1)
        halves = np.take_along_axis(responses, peak[:, None], axis=1)[:, 0]
        chunks, source, starts = self.pool(halves, bounds)
        active = np.maximum(chunks + self.weights["bias"], 0)
        counts = np.diff(starts)
        mean = np.add.reduceat(active, starts[:-1]) / counts[:, None]
        error = (1 / (1 + np.exp(-(mean @ self.weights["out"] + self.weights["out_bias"]))) - target) * weight
        back = np.repeat(error / counts, counts)[:, None] * self.weights["out"] * (active > 0)
        at = source * _HALF + np.take_along_axis(peak, source, axis=0) * _STRIDE
        filters = np.zeros_like(self.weights["filters"])
        for k in range(_WIDTH):
            np.add.at(filters[k], (padded[at + k], np.arange(_FILTERS)), back)
        filters[:, 0] = 0
        return {"filters": filters, "bias": back.sum(axis=0), "out": error @ mean, "out_bias": error.sum(keepdims=True)}

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 12, rate: float = 0.02) -> ByteNetwork:
        """Fit by Adam on batches of about 64 kB; classes weigh as they are in ``labels``. Without rows nothing changes."""
        batches = []
        for first, data, offsets in text_slices(texts, 65_536):
            batches.append((data, offsets, labels[first : first + len(offsets) - 1].astype(np.float32)))
        rng, step = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for epoch in range(epochs):
            for i in rng.permutation(len(batches)):
                data, offsets, target = batches[i]
                step += 1
                gradients = self.gradients(data, offsets, target, np.full(len(target), 1 / len(target), np.float32))
                for k, g in gradients.items():
                    g = g + 1e-5 * self.weights[k]
                    one, two = moments[k]
                    one += 0.1 * (g - one)
                    two += 0.01 * (g * g - two)
                    pace = rate * (1 - epoch / epochs)
                    self.weights[k] -= pace * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-6)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_ROWS) -> ByteNetwork:
    """A network fitted on at most ``per_class`` documents of each quality label, none of them held out."""
    sample = labelled_sample(docs, labels, ["quality"], per_class).orderBy(F.xxhash64("text"), "quality").toArrow()
    texts, target = sample["text"].to_pylist(), sample["quality"].to_numpy()
    texts = [text for whole in texts for text in (whole, *_excerpts(whole))]
    return ByteNetwork().fit(pa.array(texts, pa.large_string()), np.repeat(target, 3))


def _excerpts(text: str) -> tuple[str, str]:
    """Two short pieces of a training text, so that the network also learns what short documents look like."""
    words = text.split(" ")
    size = 2 + len(text) % 29
    middle = len(words) // 2
    return " ".join(words[:size]), " ".join(words[middle : middle + size // 2 + 1])


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row; null counts as empty; other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(data, offsets) for _, data, offsets in text_slices(batch.column(1))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
