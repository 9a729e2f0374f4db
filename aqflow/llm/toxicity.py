"""Toxicity classifier: a linear model on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, each found by hashing.  Naive Bayes first says how
much more often an n-gram occurs in toxic texts than in others; a logistic layer then learns
weights for the n-grams so scaled, which lets rare but telling ones speak and keeps common ones
quiet.  A trained n-gram adds one number to the score, so scoring looks up one small table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aqflow.llm.array_files import pack, unpack
from aqflow.llm.quality import held_out
from aqflow.llm.text_arrays import LOWER, SEPARATOR, mixed, text_slices, text_sums

# Hashed n-grams, and their lengths in bytes; white space counts as one byte of any kind.
FEATURES = 1 << 20
GRAMS = (4, 6, 8)
# Labelled documents learned from at most: the first by a hash of their ids.
TRAINING_ROWS = 8000
EPOCHS = 4
RATE = 4.0
# Texts added to every n-gram's counts, in the shares of the labels, before their ratio is taken.
SMOOTHING = 10.0
# A text is predicted toxic from this score on.
ACCEPT = 0.5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.where(SEPARATOR, np.uint8(32), LOWER)


def gram_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each text's distinct n-grams, and the texts' offsets among them.

    N-grams also begin and end with the text: a space is read on either side of it.
    """
    sizes = np.diff(offsets)
    padded = np.full(len(data) + 2 * len(sizes), 32, np.uint8)
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded[np.arange(len(data)) + 2 * text + 1] = _PLAIN[data]
    edges = offsets + 2 * np.arange(len(offsets))
    shift = np.uint64(64 - (FEATURES - 1).bit_length())
    code, wide = np.zeros(len(padded), np.uint64), padded.astype(np.uint64)
    by_length = []
    for n in range(1, max(GRAMS) + 1):
        code = code[:len(padded) - n + 1] << np.uint64(8) | wide[n - 1:]
        if n in GRAMS:
            by_length.append((n, (mixed(code + np.uint64(n) * _STEP) >> shift).astype(np.int32)))
    # The last place written for a feature stands for all its places in the text.
    last = np.zeros(FEATURES, np.int32)
    out, ends = [np.zeros(0, np.int32)], [0]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = np.concatenate([codes[a:max(b - n + 1, a)] for n, codes in by_length])
        place = np.arange(len(own), dtype=np.int32)
        last[own] = place
        out.append(own[last[own] == place])
        ends.append(ends[-1] + len(out[-1]))
    return np.concatenate(out), np.array(ends)


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log-odds of a toxic text, and the odds of one without n-grams."""

    table: np.ndarray
    bias: float


def fit(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> ToxicityModel:
    """Learn from sets of features with labels 0 and 1; the same input gives the same model.

    Without examples, or with one label only, the model answers by the share of that label.
    """
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(FEATURES, np.float32), prior)
    of_label = np.bincount(labels, minlength=2)
    # An n-gram seen in a text or two says little, since the added counts have the shares of the labels.
    counts = np.repeat(SMOOTHING * of_label[:, None] / len(labels), FEATURES, axis=1)
    for features, label in zip(examples, labels):
        counts[label][features] += 1
    ratio = np.log(counts[1] / of_label[1] * of_label[0] / counts[0])
    # Squared with its sign, so that the many faint ratios of a long text don't drown a strong one.
    scale = (ratio * np.abs(ratio)).astype(np.float32)
    weights, bias = np.zeros(FEATURES, np.float32), prior
    rng = np.random.default_rng(11)
    steps = epochs * len(labels)
    for epoch in range(epochs):
        for at, i in enumerate(rng.permutation(len(labels))):
            features = examples[i]
            scaled = scale[features]
            p = 1 / (1 + np.exp(-np.clip(bias + float(scaled @ weights[features]), -30, 30)))
            now = rate * (1 - (epoch * len(labels) + at) / steps) * (p - labels[i])
            # Divided by the length of the scaled set: long texts move the weights as far as short ones.
            weights[features] -= now / max(float(scaled @ scaled), 1.0) * scaled
            bias -= 0.01 * now
    return ToxicityModel(weights * scale, float(bias))


def _packed_sets(docs: DataFrame) -> DataFrame:
    """``(label, features)``: the sets of ``gram_sets``, compressed on their way to the task that learns."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                features, at = gram_sets(data, offsets)
                sets = [pack(np.sort(features[a:b]), True) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sets, pa.binary())], ["label", "features"])
    return docs.select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, features binary")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` documents that ``labels(doc_id, label)`` marks 0 or 1.

    Rows with another or no label are left out; of several labels for one document the smallest counts.
    """
    chosen = (labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def learn(batches):
        found = sorted((r["label"], r["features"]) for batch in batches for r in batch.to_pylist())
        model = fit([unpack(f, np.int32, True) for _, f in found], np.array([label for label, _ in found], int))
        yield pa.RecordBatch.from_pydict({"table": [model.table.astype(np.float32).tobytes()], "bias": [model.bias]})

    # One task learns from the bounded sample; the driver gets the finished table.
    learned = _packed_sets(sample).repartition(1).mapInArrow(learn, "table binary, bias double").first()
    return ToxicityModel(np.frombuffer(learned["table"], np.float32), learned["bias"]) if learned else fit([], np.zeros(0, int))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: the probability that a whole text is toxic.  Null and empty texts score alike."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                features, at = gram_sets(data, offsets)
                odds = np.clip(model.bias + text_sums(model.table[features], at), -500, 500)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of all documents, learned from ``labels(doc_id, toxic)`` outside the held-out fold."""
    model = train(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
