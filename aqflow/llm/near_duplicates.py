"""Near-duplicate documents by weighted Jaccard similarity of five-word shingles.

A shingle weighs its count in the document times its inverse document frequency.
Improved consistent weighted sampling draws a signature in which two documents agree at
each place with a probability equal to their similarity; documents that agree on a whole
band of places meet in a bucket, and every link is verified on the texts themselves.

Large buckets do not make all pairs.  First each member is compared with its bucket's
smallest id; then only members which that left outside the smallest id's component are
compared with all others of their bucket, in tiles that return no more links than connect them.  No link between different texts of a bucket is
missed, because whatever is not compared is connected already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from aqflow.functions.joins import dimension
from aqflow.llm.array_files import pack, unpack
from aqflow.llm.components import connected_components
from aqflow.llm.text_arrays import SLICE_BYTES, mixed, range_hashes, shingles, text_slices, text_sums, word_hashes, word_spans
from aqflow.session import shared_dir

WORDS = 5
THRESHOLD = 0.8
# 1 - (1 - 0.8 ** 4) ** 14: a pair at the threshold meets in some bucket with probability 0.9994.
BANDS = 14
BAND_ROWS = 4
# Document frequencies are counted in this many hashed cells.
CELLS = 1 << 22

# Buckets up to this size pair their members in a join; larger ones are compared in tiles about TILE wide.
SMALL = 32
TILE = 1024

_PARTS = 64
_ID_BITS = np.uint64(44)
_DRAWS = 1 << 16
_rng = np.random.default_rng(8675309)
_R = _rng.gamma(2, 1, _DRAWS).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, _DRAWS)).astype(np.float32)
_BETA = _rng.random(_DRAWS).astype(np.float32)
_TURNS = _rng.integers(1 << 62, size=BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text as (text number, 44-bit hash) keys in order, their counts, and the word arrays."""
    starts, ends, at = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    found, out = shingles(words, at, WORDS)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(out))
    keys, counts = np.unique(text << _ID_BITS | found >> np.uint64(20), return_counts=True)
    return keys, counts, words, at


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(CELLS - 1)).astype(np.int64)


class ShingleWeights:
    """Inverse document frequencies of shingles.

    The frequency of a shingle is the number of documents in its hashed cell, so the table has
    one size whatever the corpus.  Tasks share it as a broadcast.
    """

    def __init__(self, logs: Broadcast):
        self.logs = logs

    def log_weights(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Logarithm of count times inverse document frequency."""
        return self.logs.value[_cells(keys)] + np.log(counts)


def _copies(docs: DataFrame) -> DataFrame:
    """``id`` of documents that share a bucket of plain min-hashes with a smaller id: most of every group of near copies, but its first."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                keys = _features(data, offsets)[0]
                text = keys >> _ID_BITS
                starts = np.flatnonzero(np.diff(text, prepend=np.uint64(1 << 20)))
                if not len(starts):
                    continue
                shingle = mixed(keys & ((np.uint64(1) << _ID_BITS) - np.uint64(1)))
                least = np.stack([np.minimum.reduceat(shingle * turn, starts) for turn in _TURNS], axis=1)
                ids = batch.column(0).slice(row, end - row).take(pa.array(text[starts].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * BANDS, pa.int32()), pa.array(_buckets(least).ravel()))],
                                                 ["id", "buckets"])

    members = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "id long, buckets array<long>")
               .select("id", F.explode("buckets").alias("bucket"))).checkpoint()
    least = members.groupBy("bucket").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return members.join(least, "bucket").where("id > least").select("id").distinct().checkpoint()


def shingle_weights(docs: DataFrame) -> ShingleWeights:
    """Count in how many documents the shingles of each hashed cell occur.

    Near copies count once: otherwise a large group of them would discount what its members share,
    while each one's few changed words weighed in full, and the group would fall apart.
    """
    def count(batches):
        total, documents = np.zeros(CELLS, np.uint32), 0
        for batch in batches:
            documents += batch.num_rows
            for _, _, data, offsets in text_slices(batch.column(0)):
                cells, n = np.unique(_cells(_features(data, offsets)[0]), return_counts=True)
                total[cells] += n.astype(np.uint32)
        parts = total.reshape(_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([documents] * _PARTS, pa.int64()), pa.array([pack(p) for p in parts], pa.binary())],
                                         ["part", "documents", "counts"])

    def add(blocks: pa.Table) -> pa.Table:
        total = sum(unpack(b, np.uint32).astype(np.int64) for b in blocks["counts"].to_pylist())
        documents = sum(blocks["documents"].to_pylist())
        logs = np.log(np.log1p(max(documents, 1) / np.maximum(total, 1))).astype(np.float32)
        return pa.table({"part": blocks["part"][:1], "logs": pa.array([logs.tobytes()], pa.binary())})

    own = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(dimension(_copies(docs)), "id", "left_anti")
    # As many rows as there are parts, of one size.
    rows = own.select("text").mapInArrow(count, "part int, documents long, counts binary").groupBy("part").applyInArrow(add, "part int, logs binary").collect()
    logs = np.zeros((_PARTS, CELLS // _PARTS), np.float32)
    for r in rows:
        logs[r["part"]] = np.frombuffer(r["logs"], np.float32)
    return ShingleWeights(docs.sparkSession.sparkContext.broadcast(logs.ravel()))


def _buckets(drawn: np.ndarray) -> np.ndarray:
    """The bucket of each text in every band of its drawn places."""
    places = np.arange(0, drawn.size, BAND_ROWS)
    buckets = range_hashes(drawn.ravel(), places, places + BAND_ROWS).reshape(-1, BANDS)
    return mixed(buckets + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signature(keys: np.ndarray, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the texts that have shingles, the bucket of each in every band, and 16 bits of each place."""
    text = keys >> _ID_BITS
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(keys) else np.zeros(0, int)
    if not len(starts):
        return starts, np.zeros((0, BANDS), np.int64), np.zeros((0, BANDS * BAND_ROWS), np.uint16)
    sizes = np.diff(np.append(starts, len(keys)))
    shingle = mixed(keys & ((np.uint64(1) << _ID_BITS) - np.uint64(1)))
    log_weights = log_weights.astype(np.float32)
    drawn = np.empty((len(starts), BANDS * BAND_ROWS), np.uint64)
    for i, turn in enumerate(_TURNS):
        draw = (shingle * turn >> np.uint64(48)).astype(np.int32)
        r, beta = _R[draw], _BETA[draw]
        level = np.floor(log_weights / r + beta)
        rank = _LOG_C[draw] - r * (level - beta + 1)
        hits = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        best = hits[np.searchsorted(hits, starts)]
        drawn[:, i] = mixed(shingle[best] + level[best].astype(np.int64).astype(np.uint64))
    return text[starts].astype(np.int64), _buckets(drawn), drawn.astype(np.uint16)


def signatures(docs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """``(doc_id, digest, check, buckets, places)`` of every document with words; equal word sequences have equal values."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                keys, counts, words, at = _features(data, offsets)
                text, buckets, drawn = _signature(keys, weights.log_weights(keys, counts))
                digest = range_hashes(words, at[text], at[text + 1])
                whole = np.arange(len(text)) * BANDS
                check = range_hashes(buckets.view(np.uint64).ravel(), whole, whole + BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row).take(pa.array(text)), pa.array(digest.view(np.int64)), pa.array(check.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * BANDS, pa.int32()), pa.array(buckets.ravel())),
                     pa.array([d.tobytes() for d in drawn], pa.binary())],
                    ["doc_id", "digest", "check", "buckets", "places"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, digest long, check long, buckets array<long>, places binary")


def _tile_links(weights: ShingleWeights, threshold: float):
    """Links of a tile between members of different components, as few as connect them; each text is read once."""
    def compare(table: pa.Table) -> pa.Table:
        ids, part, outside, block = (table[c].to_numpy() for c in ("b", "in", "outside", "block"))
        places = np.frombuffer(b"".join(table["places"].to_pylist()), np.uint16).reshape(len(ids), -1, BAND_ROWS)
        # The bands on which this bucket's members agree; a pair is compared in the first band that it shares.
        own = (places == places[:1]).all(axis=(0, 2))
        keys, weight = [], []
        for row, _, data, offsets in text_slices(table["text"].combine_chunks()):
            found, counts, _, _ = _features(data, offsets)
            keys.append(found + (np.uint64(row) << _ID_BITS))
            weight.append(np.exp(weights.log_weights(found, counts)))
        keys, weight = np.concatenate(keys), np.concatenate(weight)
        at = np.searchsorted(keys, np.arange(len(ids) + 1, dtype=np.uint64) << _ID_BITS)
        names, shingle = np.unique(keys & ((np.uint64(1) << _ID_BITS) - np.uint64(1)), return_inverse=True)
        total = text_sums(weight, at)
        left = np.flatnonzero(block == table["i"][0].as_py())
        right = np.flatnonzero(block == table["j"][0].as_py())
        label, links = part.copy(), []
        for a in left:
            to = right[(label[right] != label[a]) & (outside[a] | outside[right])]
            if len(to):
                to = to[own[(places[to] == places[a]).all(axis=2).argmax(axis=1)]]
            if not len(to):
                continue
            held = np.zeros(len(names))
            held[shingle[at[a]:at[a + 1]]] = weight[at[a]:at[a + 1]]
            sizes = at[to + 1] - at[to]
            ends = np.cumsum(sizes)
            where = np.repeat(at[to] - ends + sizes, sizes) + np.arange(ends[-1])
            common = text_sums(np.minimum(held[shingle[where]], weight[where]), np.concatenate([[0], ends]))
            for b in to[common >= threshold * (total[a] + total[to] - common)]:
                if label[b] != label[a]:
                    links.append((ids[a], ids[b]))
                    label[label == label[b]] = label[a]
        return pa.table({"a": [x for x, _ in links], "b": [x for _, x in links]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return compare


def similarities(pairs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """Weighted Jaccard similarity of each row of ``pairs(a, b, text_a, text_b)``; 0 if neither text has words."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(2), SLICE_BYTES // 2):
                sides = [(data, offsets), *(x[2:] for x in text_slices(batch.column(3).slice(row, end - row), 1 << 60))]
                keys, w = [], []
                for side in sides:
                    found, counts, _, _ = _features(*side)
                    keys.append(found)
                    w.append(np.exp(weights.log_weights(found, counts)))
                _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                rows = np.arange(end - row + 1, dtype=np.uint64) << _ID_BITS
                common = text_sums(np.minimum(w[0][i], w[1][j]), np.searchsorted(keys[0][i], rows))
                total = sum(text_sums(x, np.searchsorted(k, rows)) for k, x in zip(keys, w))
                similarity = common / np.maximum(total - common, 1e-300)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(similarity)],
                                                 ["a", "b", "similarity"])
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, similarity double")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, class_id, kept)``: documents linked, directly or through others, by similarity.

    A class is named by its smallest ``doc_id``, the one document that is kept.  Texts without
    words, null ones included, are alike to nothing and stand alone.  Rows that repeat a
    ``doc_id`` stay as they are and share a class.
    """
    shared_dir(docs.sparkSession)
    weights = shingle_weights(docs)
    signed = signatures(docs, weights).checkpoint()
    texts = signed.groupBy("digest", "check").agg(F.min("doc_id").alias("id"), F.first("buckets").alias("buckets"), F.first("places").alias("places"))
    members = texts.select("id", F.explode("buckets").alias("bucket"))
    least = members.groupBy("bucket").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = members.join(least, "bucket").select("bucket", "a", F.col("id").alias("b")).checkpoint()
    own = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    own = own.join(members.select(F.col("b").alias("id")).distinct(), "id", "left_semi").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(own.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(own.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return similarities(both, weights).where(F.col("similarity") >= threshold).select("a", "b").checkpoint()

    links = linked(members.where("a <> b").select("a", "b").distinct())
    part = connected_components(links)
    placed = (members.join(part.withColumnsRenamed({"id": "b", "component": "in"}), "b", "left")
              .join(part.withColumnsRenamed({"id": "a", "component": "least_in"}), "a", "left")
              .select("bucket", "b", F.coalesce("in", "b").alias("in"), F.coalesce("least_in", "a").alias("least_in"))).checkpoint()
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("in") != F.col("least_in")).alias("out")).where("out > 0")
    open_ = placed.join(sizes, "bucket").withColumn("outside", F.col("in") != F.col("least_in")).select("bucket", "b", "in", "outside", "n")
    small = open_.where(F.col("n") <= SMALL)
    few = (small.where("outside").select("bucket", F.col("b").alias("a"), F.col("in").alias("a_in")).join(small, "bucket")
           .where((F.col("in") != F.col("a_in")) & (~F.col("outside") | (F.col("a") < F.col("b")))).select("a", "b"))
    blocks = F.ceil(F.col("n") / TILE)
    tiles = (open_.where(F.col("n") > SMALL).join(texts.select(F.col("id").alias("b"), "places"), "b")
             .join(own.select(F.col("id").alias("b"), "text").dropDuplicates(["b"]), "b")
             .withColumn("block", F.pmod(F.xxhash64("b"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "b", "in", "outside", "block", "places", "text"))
    many = tiles.groupBy("bucket", "i", "j").applyInArrow(_tile_links(weights, threshold), "a long, b long")
    # The smallest id has been compared with every member already.
    rest = few.distinct().join(members.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
    classes = connected_components(links.unionByName(linked(rest)).unionByName(many))
    named = texts.select("digest", "check", "id").join(classes, "id", "left").select("digest", "check", F.coalesce("component", "id").alias("class_id"))
    with_words = signed.select("doc_id", "digest", "check").join(named, ["digest", "check"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return (docs.select(F.col("doc_id").cast("long")).join(with_words, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("class_id", "doc_id") == F.col("doc_id")).alias("kept")))
