"""Connected components of links between long ids, found by distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aqflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: each id links its larger neighbours to its smallest
    one, then each id links its smaller neighbours to its smallest one.  The number of rounds grows
    with the logarithm of the longest path.  Each round is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct().checkpoint())
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    roots = edges.groupBy("a").agg(F.min("b").alias("component"))
    return (roots.select(F.col("a").alias("id"), "component")
            .unionByName(roots.select(F.col("component").alias("id"), "component").distinct()))
