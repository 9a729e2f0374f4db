"""Near-duplicate embeddings: all pairs of one label by cosine, compared in tiles.

Vectors are turned to their principal axes, so the first coordinates carry most of a
product.  A tile multiplies leading coordinates first; the norms of what remains bound the
rest, and a pair whose bound stays under the threshold is given up.  Pairs that reach
the end are decided on the original coordinates in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aqflow.functions.joins import dimension
from aqflow.llm.components import connected_components
from aqflow.session import shared_dir

THRESHOLD = 0.98
# Vectors on a side of a tile, about.
TILE = 2048
# Vectors the axes are fitted on; they decide how soon a pair is given up, never the result.
FIT_ROWS = 10_000
STEP = 16


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, the one with the largest second moment first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b)]
    turned = [x @ axes for x in unit]
    left = [np.sqrt(np.maximum(1 - np.cumsum(x * x, axis=1), 0)) for x in turned]
    out = np.zeros((len(a), len(b)), bool)
    lead = min(STEP, a.shape[1])
    for top in range(0, len(a), 128):
        rows = slice(top, top + 128)
        product = turned[0][rows, :lead] @ turned[1][:, :lead].T
        i, j = np.nonzero(product + np.outer(left[0][rows, lead - 1], left[1][:, lead - 1]) >= threshold - 1e-9)
        for part in range(0, len(i), 1 << 16):
            x, y = i[part:part + (1 << 16)] + top, j[part:part + (1 << 16)]
            so_far = product[x - top, y]
            for at in range(lead, a.shape[1], STEP):
                end = min(at + STEP, a.shape[1])
                so_far = so_far + np.einsum("ij,ij->i", turned[0][x, at:end], turned[1][y, at:end])
                open_ = so_far + left[0][x, end - 1] * left[1][y, end - 1] >= threshold - 1e-9
                x, y, so_far = x[open_], y[open_], so_far[open_]
            out[x, y] = np.einsum("ij,ij->i", unit[0][x], unit[1][y]) >= threshold
    return out


def _tile(axes: np.ndarray, threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[k].to_numpy() for k in ("id", "copies", "block"))
        vectors = matrix(table["vector"])
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        turn = axes if len(axes) == vectors.shape[1] else np.eye(vectors.shape[1])
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = linked_pairs(vectors[a], vectors[b], turn, threshold)
        if i == j:
            np.fill_diagonal(links, False)
        n = np.zeros(len(ids), np.int64)
        n[a] = links @ copies[b]
        if i != j:
            n[b] = copies[a] @ links
        # Within the tile, every vector takes the smallest id that links reach.
        a, b = a[links.any(axis=1)], b[links.any(axis=0)]
        links = links[links.any(axis=1)][:, links.any(axis=0)]
        root, before = ids.copy(), None
        while len(a) and (before is None or (root != before).any()):
            before = root.copy()
            root[a] = np.minimum(root[a], np.where(links, root[b], np.iinfo(np.int64).max).min(axis=1))
            root[b] = np.minimum(root[b], np.where(links, root[a][:, None], np.iinfo(np.int64).max).min(axis=0))
        found = n > 0
        return pa.table({"id": ids[found], "links": n[found], "root": root[found]})
    return compare


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least ``threshold``.  Vectors
    that are null, zero or hold null or non-finite components, and those without a label, link with
    nothing; so do vectors of different lengths.  Without any usable vector, no row has links.  Equal vectors are compared once and counted as often
    as they occur.  A tile returns link counts and one root for each vector, never its pairs.
    """
    shared_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    fit = F.col("label").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    distinct = (vectors.where(fit).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("length", F.size("vector")).checkpoint())
    sample = distinct.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").toPandas()["vector"]
    longest = max((len(v) for v in sample), default=0)
    if not longest:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(np.array([v for v in sample if len(v) == longest]).reshape(-1, longest))
    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("blocks"))
    tiles = (distinct.join(dimension(sizes), ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "length", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "copies", "block", "vector"))
    found = tiles.groupBy("label", "length", "i", "j").applyInArrow(_tile(axes, threshold), "id long, links long, root long").checkpoint()
    part = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select("label", "vector", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(part, "id", "left").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    # A key that is null for what links with nothing, so that only one row each comes back for it.
    return (vectors.withColumn("vector", F.when(fit, F.col("vector"))).join(classes, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
