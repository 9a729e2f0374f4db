"""Document quality classifier on learned subword embeddings.

A document is the mean of learned vectors of its words, word pairs and character n-grams,
each found by hashing; a softmax layer turns the mean into class probabilities.  Vectors and
layer are trained together by stochastic gradient descent on a bounded sample of labelled
documents.  Because the layer is linear, a trained feature adds one number to the score,
so scoring looks up a table that fits the processor's cache.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aqflow.llm.array_files import pack, unpack
from aqflow.llm.text_arrays import SEPARATOR, text_slices, text_sums, word_hashes, word_spans

# Hashed features, and the length of their vectors.
FEATURES = 1 << 17
DIMENSIONS = 8
# Labelled documents trained on at most: the first by a hash of their ids.
TRAINING_ROWS = 8000
EPOCHS = 3
RATE = 0.7
# A document is predicted good from this score on.
ACCEPT = 0.3

_GRAMS = (3, 4)
_TURN = np.uint32(2654435761)


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of words, word pairs and character n-grams, each with the texts' offsets among them."""
    starts, ends, at = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=False)
    shift = np.uint64(64 - (FEATURES - 1).bit_length())
    second = np.ones(len(words), bool)
    second[at[:-1][np.diff(at) > 0]] = False
    pairs = np.flatnonzero(second)
    out = [(words >> shift, at), ((words[pairs] * np.uint64(3) + words[pairs - 1]) * np.uint64(0x9E3779B97F4A7C15) >> shift, np.searchsorted(pairs, at))]
    # White space of any kind and length one byte wide; n-grams end with their text.
    plain = np.where(SEPARATOR[data], np.uint8(32), data).astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in _GRAMS:
        last = max(len(data) - n + 1, 0)
        gram = np.zeros(last, np.uint32)
        for i in range(n):
            gram = gram * np.uint32(0x01000193) + plain[i:i + last]
        inside = np.flatnonzero(text[:last] == text[n - 1:])
        out.append(((gram[inside] * _TURN) >> np.uint32(32 - (FEATURES - 1).bit_length()), np.searchsorted(inside, offsets)))
    return out


def _feature_counts(docs: DataFrame) -> DataFrame:
    """Distinct features of each document and their counts, packed; at most ``FEATURES`` of them."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                rows = []
                parts = _features(data, offsets)
                for i in range(end - row):
                    rows.append(np.unique(np.concatenate([f[at[i]:at[i + 1]].astype(np.uint32) for f, at in parts]), return_counts=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array([pack(f, True) for f, _ in rows], pa.binary()),
                     pa.array([pack(n.astype(np.uint32)) for _, n in rows], pa.binary())], ["label", "features", "counts"])
    return docs.select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, features binary, counts binary")


class QualityModel:
    """What each feature adds to the log-odds of a good document, and the odds of one without features."""

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table, bias


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> QualityModel:
    """Train on ``(features, counts)`` of documents with labels 0 and 1; the same input gives the same model.

    Without examples, or with one label only, the model answers by the share of that label.
    """
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), prior)
    rng = np.random.default_rng(7)
    vectors = np.zeros((FEATURES, DIMENSIONS), np.float32)
    layer = rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0, prior], np.float32)
    means = [(n / max(n.sum(), 1)).astype(np.float32) for _, n in examples]
    steps = epochs * len(labels)
    for epoch in range(epochs):
        for at, i in enumerate(rng.permutation(len(labels))):
            features, mean = examples[i][0], means[i]
            now = rate * (1 - (epoch * len(labels) + at) / steps)
            hidden = mean @ vectors[features]
            out = hidden @ layer + bias
            p = np.exp(out - out.max())
            p /= p.sum()
            p[labels[i]] -= 1
            # A long layer speeds up learning; beyond some length it would run away.
            back = layer @ p / max(float((layer * layer).sum()) / 8, 1.0)
            layer -= now * np.outer(hidden, p)
            bias -= now * 0.1 * p
            # Divided by how much a mean moves with its vectors: documents of many features learn as fast as short ones.
            vectors[features] -= np.outer(now * mean / max(float(mean @ mean), 1e-9), back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` documents that ``labels(doc_id, label)`` marks 0 or 1.

    Rows with another or no label are left out.
    """
    chosen = (labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    def learn(batches):
        found = sorted((r["label"], r["features"], r["counts"]) for batch in batches for r in batch.to_pylist())
        model = fit([(unpack(f, np.uint32, True), unpack(n, np.uint32)) for _, f, n in found], np.array([r[0] for r in found], int))
        yield pa.RecordBatch.from_pydict({"table": [model.table.astype(np.float32).tobytes()], "bias": [model.bias]})

    # One task learns from the sample; the driver gets the finished table.
    model = _feature_counts(sample).repartition(1).mapInArrow(learn, "table binary, bias double").first()
    return QualityModel(np.frombuffer(model["table"], np.float32), model["bias"]) if model else fit([], np.zeros(0, int))


def _scores(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability that each text of an Arrow column is good."""
    out = [np.zeros(0)]
    for _, _, data, offsets in text_slices(column):
        total, n = 0, 0
        for features, at in _features(data, offsets):
            total = total + text_sums(model.table[features], at)
            n = n + np.diff(at)
        out.append(1 / (1 + np.exp(-model.bias - total / np.maximum(n, 1))))
    return np.concatenate(out)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: the probability that a whole text is good.  Null and empty texts get the model's prior."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_accepted(docs: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``accept``."""
    # Only the texts go to Python, and only their scores come back.
    scored = F.arrow_udf(lambda texts: pa.array(_scores(model, texts)), "double")
    return docs.where(scored("text") >= accept)


def held_out(folds: int = 5, fold: int = 0):
    """Whether crc32 of ``doc_id`` as text, modulo ``folds``, is ``fold``: such labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of all documents, learned from ``labels(doc_id, quality)`` outside the held-out fold."""
    model = train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
