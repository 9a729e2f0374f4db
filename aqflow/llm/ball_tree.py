"""Exact top-k search by inner product with ball trees.

Rows are dealt to shards; each shard builds a ball tree and searches it by branch and
bound: a ball with centre c and radius r holds no vector whose product with q exceeds
q.c + |q| r, so balls are entered by decreasing bound and left out once the bound is below
the k-th best score.  A first round searches one shard for each query; its k-th score is
the bound that all shards start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from aqflow.llm.vector_pairs import finite, matrix

K = 5
LEAF = 256
# Rows in a shard, and queries searched together, about.
SHARD_ROWS = 8192
QUERY_ROWS = 4096

_NONE = -(2 ** 63 - 1)


class BallTree:
    """Balls over the rows of an integer matrix, halved along their widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.centre = vectors.mean(axis=0)
        away = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = float(away.max())
        self.parts: list[BallTree] = []
        if len(ids) > LEAF and self.radius > 0:
            pole = vectors[away.argmax()]
            along = vectors @ (vectors[np.linalg.norm(vectors - pole, axis=1).argmax()] - pole)
            order = np.argsort(along, kind="stable")
            half = len(ids) // 2
            self.parts = [BallTree(ids[x], vectors[x]) for x in (order[:half], order[half:])]
        else:
            self.ids, self.vectors = ids, vectors

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """At least the largest product of each query with a vector of this ball."""
        out = queries @ self.centre + norms * self.radius
        return out + np.abs(out) * 1e-9 + 1e-6


class Search:
    """The k best rows of each query found so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.least = least
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, ball: BallTree, who: np.ndarray) -> None:
        """Search ``ball`` for the queries numbered ``who``, each taking the half with the higher bound first."""
        who = who[ball.bound(self.queries[who], self.norms[who]) >= np.maximum(self.scores[who, -1], self.least[who])]
        if not len(who):
            return
        if ball.parts:
            a, b = ball.parts
            first = a.bound(self.queries[who], self.norms[who]) >= b.bound(self.queries[who], self.norms[who])
            for part, group in ((a, who[first]), (b, who[~first]), (b, who[first]), (a, who[~first])):
                self.visit(part, group)
            return
        scores = _products(self.queries[who], ball.vectors)
        scores[self.ids[who][:, None] == ball.ids] = _NONE
        scores = np.concatenate([self.scores[who], scores], axis=1)
        ids = np.concatenate([self.found[who], np.broadcast_to(ball.ids, (len(who), len(ball.ids)))], axis=1)
        ids = np.where(scores == _NONE, np.iinfo(np.int64).max, ids)
        best = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[who], self.found[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; both matrices hold whole numbers as doubles."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a @ b.T).astype(np.int64) if most < 2 ** 53 else a.astype(np.int64) @ b.astype(np.int64).T


def _searched(k: int):
    def search(table: pa.Table) -> pa.Table:
        ids, asks, least = (table[c].to_numpy() for c in ("vec_id", "asks", "least"))
        vectors = matrix(table["vector"])
        queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        got = Search(ids[queries], vectors[queries], least[queries], k)
        if len(rows) and len(queries):
            got.visit(BallTree(ids[rows], vectors[rows]), np.arange(len(queries)))
        there = got.scores > _NONE
        return pa.table({"query_id": np.repeat(got.ids, there.sum(axis=1)), "vec_id": got.found[there], "score": got.scores[there]})
    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = K, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest integer product for each query.

    Components become ``floor(scale * x)``.  Queries are the rows where ``is_query`` holds, searched
    against every other row; ties go to the smaller ``vec_id``.  Vectors that are null or hold null or
    non-finite components take no part; vectors of different lengths are not compared.  Rows that repeat
    a ``vec_id`` count as one row each, but as one query.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked"))
            .where(finite("vector")).select("vec_id", "asked", F.size("vector").alias("length"),
                                            F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards, groups = -(-n // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    queries = (rows.where("asked").dropDuplicates(["vec_id"])
               .withColumns({"group": F.pmod(F.xxhash64("vec_id"), F.lit(groups)), "least": F.lit(_NONE), "asks": F.lit(True)}))
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)), "least": F.lit(_NONE), "asks": F.lit(False),
                              "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    columns = ["length", "shard", "group", "asks", "least", "vec_id", "vector"]

    def searched(asking: DataFrame) -> DataFrame:
        return (dealt.select(*columns).unionByName(asking.select(*columns)).groupBy("length", "shard", "group")
                .applyInArrow(_searched(k), "query_id long, vec_id long, score long"))

    if shards > 1:
        home = searched(queries.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards))))
        known = home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
        queries = (queries.join(known.select(F.col("query_id").alias("vec_id"), "kth"), "vec_id", "left")
                   .withColumn("least", F.coalesce("kth", "least")))
    found = searched(queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
