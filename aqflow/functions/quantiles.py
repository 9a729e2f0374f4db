"""Exact and approximate percentiles that never gather a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a pooled percentile over a very large table would land
in a single task.  ``exact_percentiles`` instead ranks distinct values:

1. Count each distinct value per group (map-side combined, shuffled by value).
2. While some group still has too many distinct values to rank in one task,
   split its values into ``fanout`` buckets at approximate quantiles of the
   distinct values, count rows per bucket (a small table), and keep only the
   buckets that hold a wanted rank, with the rank made relative to the bucket.
3. Rank the few remaining distinct values with a running sum and read off the
   values at the two ranks around each position, interpolating linearly at
   position ``q * (n - 1)`` as numpy does.

Only per-group and per-bucket counts reach the driver; their size is bounded by
the number of groups times ``fanout``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.functions.joins import dimension
from aqflow.session import new_run_dir

_V = "_qv"
_N = "_qn"


def _lerp(lo, hi, t):
    """numpy's linear interpolation, including its switch at t >= 0.5."""
    diff = hi - lo
    return F.when(t >= F.lit(0.5), hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      group_cols: Sequence[str] = (), *,
                      max_rank_values: int = 5_000_000, fanout: int = 1024) -> DataFrame:
    """Exact linear-interpolated percentiles of ``value`` per group.

    Returns one row per group and probability: ``group_cols..., prob, n, value``;
    groups without a non-null value are absent.
    """
    g = list(group_cols)
    pooled = not g
    if pooled:
        df = df.withColumn("_qg", F.lit(0))
        g = ["_qg"]
    base = df.select(*g, F.col(value).cast("double").alias(_V)).where(F.col(_V).isNotNull())
    base = base.where(~F.isnan(F.col(_V)))
    vc = base.groupBy(*g, _V).agg(F.count(F.lit(1)).alias(_N))
    # A table rather than a cache: the result is lazy, so nothing here could release the cache.
    counts = new_run_dir(df.sparkSession, "value-counts")
    vc.write.parquet(counts)
    vc = df.sparkSession.read.schema(vc.schema).parquet(counts)

    sizes = vc.groupBy(*g).agg(F.sum(_N).alias("n"), F.count(F.lit(1)).alias("distinct"))
    targets = (sizes.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("pos", F.col("prob") * (F.col("n") - F.lit(1)).cast("double"))
               .withColumn("lo", F.floor("pos").cast("long"))
               .withColumn("hi", F.ceil("pos").cast("long"))
               .withColumn("t", F.col("pos") - F.col("lo").cast("double")))
    ranks = (targets.select(*g, F.col("lo").alias("rank"))
             .unionByName(targets.select(*g, F.col("hi").alias("rank"))).distinct())

    # Refine: ranks are relative to the rows of their scope in ``cand``;
    # ``offset`` is the number of rows of the group before that scope.
    cand = vc
    wanted = ranks.withColumn("offset", F.lit(0).cast("long"))
    scope = list(g)
    while True:
        widest = cand.groupBy(*scope).count().agg(F.max("count")).first()[0] or 0
        if widest <= max_rank_values:
            break
        bucket = f"_qb{len(scope) - len(g) + 1}"
        bounds = cand.groupBy(*scope).agg(
            F.percentile_approx(_V, [j / fanout for j in range(1, fanout)], 10 * fanout).alias("_bounds"))
        # The sketch merge order varies between runs, so fix the bounds once: every later
        # action must see the same buckets the offsets were computed from.
        bounds = bounds.checkpoint(eager=True)
        cand = cand.join(bounds, scope, "inner")
        cand = cand.withColumn(bucket, F.size(F.filter("_bounds", lambda b: b < F.col(_V)))).drop("_bounds")
        per_bucket = cand.groupBy(*scope, bucket).agg(F.sum(_N).alias("_bn"))
        w = Window.partitionBy(*scope).orderBy(bucket)
        per_bucket = per_bucket.withColumn("_bstart", F.sum("_bn").over(w) - F.col("_bn"))
        cond = [F.col("w." + c) == F.col("b." + c) for c in scope] + [
            F.col("w.rank") - F.col("w.offset") >= F.col("b._bstart"),
            F.col("w.rank") - F.col("w.offset") < F.col("b._bstart") + F.col("b._bn")]
        hit = (wanted.alias("w").join(per_bucket.alias("b"), cond, "inner")
               .select(*[F.col("w." + c) for c in scope], "w.rank",
                       (F.col("w.offset") + F.col("b._bstart")).alias("offset"), F.col("b." + bucket)))
        wanted = hit.checkpoint(eager=True)
        scope = scope + [bucket]
        keep = wanted.select(*scope).distinct()
        cand = cand.join(dimension(keep), scope, "left_semi")

    w = Window.partitionBy(*scope).orderBy(_V)
    ranked = cand.withColumn("_end", F.sum(_N).over(w)).withColumn("_start", F.col("_end") - F.col(_N))
    located = (ranked.alias("r").join(
        wanted.alias("w"),
        [F.col("r." + c) == F.col("w." + c) for c in scope] + [
            F.col("w.rank") - F.col("w.offset") >= F.col("r._start"),
            F.col("w.rank") - F.col("w.offset") < F.col("r._end")], "inner")
        .select(*[F.col("w." + c) for c in g], F.col("w.rank"), F.col("r." + _V).alias("v")))

    lo = located.select(*g, F.col("rank").alias("lo"), F.col("v").alias("v_lo"))
    hi = located.select(*g, F.col("rank").alias("hi"), F.col("v").alias("v_hi"))
    out = targets.join(lo, g + ["lo"], "inner").join(hi, g + ["hi"], "inner")
    out = out.select(*g, "prob", "n", _lerp(F.col("v_lo"), F.col("v_hi"), F.col("t")).alias("value"))
    return out.drop("_qg") if pooled else out


def percentile_table(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """``exact_percentiles`` pivoted to one row per group with one column per probability."""
    long = exact_percentiles(df, value, probs, group_cols)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("value"))).alias(name)
            for p, name in zip(probs, names)]
    return long.groupBy(*group_cols).agg(*aggs) if group_cols else long.agg(*aggs)
