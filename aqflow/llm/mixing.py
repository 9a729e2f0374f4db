"""Interleaves sources so that every stretch of the output holds them by target weight.

A source of weight w gets its i-th block released at time floor((i-1)/w) and due at
ceil(i/w), as in proportionally fair scheduling.  Taking the earliest deadline among
released blocks then keeps every source within one block of its share at all times.
Weights are rounded to whole slots of a period, so the schedule repeats: it is computed
once for one period and every document finds its slot by arithmetic.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, functions as F

from aqflow.llm.running_totals import with_running_totals

BLOCK = 16
PERIOD = 10_000
# Exponent on a source's share of documents; below 1, small sources gain weight.
TEMPERATURE = 0.7


def slots_per_period(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole slots of each source, one at least, that add up to ``period``; the largest remainders round up."""
    total = math.fsum(weights.values())
    spare = period - len(weights)
    exact = {k: w / total * spare for k, w in weights.items()}
    out = {k: 1 + int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[:period - sum(out.values())]:
        out[k] += 1
    return out


def schedule(slots: dict[str, int]) -> list[tuple[str, int, int]]:
    """``(source, block, slot)`` of one period, by earliest deadline among released blocks."""
    period = sum(slots.values())
    waiting = [(0, k, 0) for k in slots]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    out = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, k, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-((i + 1) * period // -slots[k]), k, i))
        _, k, i = heapq.heappop(ready)
        out.append((k, i, now))
        if i + 1 < slots[k]:
            heapq.heappush(waiting, ((i + 1) * period // slots[k], k, i + 1))
    return out


def mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, block: int = BLOCK, period: int = PERIOD) -> DataFrame:
    """Every document's place in the mix: ``doc_id, source, weight, block, slot, position``.

    ``weights`` maps sources to target weights; by default a source weighs its share of documents
    to the power ``TEMPERATURE``.  A source that ``weights`` leaves out, or gives none, gets one slot
    a period.  Within a source, documents come in random but fixed order.  No document is
    dropped or repeated: when a source has run out, the others keep their proportions.  Null is a
    source of its own.  The driver holds the list of sources and one period of the schedule.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), name.alias("name"), F.xxhash64("doc_id").alias("shuffled"), F.lit(1).cast("long").alias("one"))
    counts = {r["name"]: r["count"] for r in rows.groupBy("name").count().collect()}
    if weights is None:
        wanted = {k: n ** TEMPERATURE for k, n in counts.items()}
    else:
        wanted = {k: max(0.0, weights.get(k[1:] if k else None, 0.0)) for k in counts}
        wanted = wanted if any(wanted.values()) else dict.fromkeys(counts, 1.0)
    slots = slots_per_period(wanted, max(period, 10 * len(counts))) if counts else {}
    length = sum(slots.values())
    plan = spark.createDataFrame(schedule(slots), "name string, block_in_period long, slot_in_period long")
    sources = spark.createDataFrame([(k, n, n / length) for k, n in slots.items()], "name string, slots long, weight double")
    ranked = with_running_totals(rows, ["name", "shuffled", "doc_id"], "one").drop("before")
    first = ranked.groupBy("name").agg(F.min("row").alias("first"))
    placed = (ranked.join(F.broadcast(sources.join(first, "name")), "name")
              .withColumn("rank", F.col("row") - F.col("first")).withColumn("block", F.floor(F.col("rank") / block))
              .withColumn("block_in_period", F.col("block") % F.col("slots")).join(F.broadcast(plan), ["name", "block_in_period"])
              .select("doc_id", "name", "weight", "block", "rank", "one",
                      (F.floor(F.col("block") / F.col("slots")) * length + F.col("slot_in_period")).alias("slot")))
    return with_running_totals(placed, ["slot", "rank"], "one").select(
        "doc_id", F.when(F.col("name") != "", F.substring("name", 2, 1 << 30)).alias("source"), "weight", "block", "slot", F.col("row").alias("position"))


def with_position(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with their place in the mix as ``mix_position``, sorted by it.

    Rows with one ``doc_id``, or with none, share the first place of theirs.
    """
    order = mixed_order(docs, weights).groupBy("doc_id").agg(F.min("position").alias("mix_position"))
    return (docs.join(order.withColumnRenamed("doc_id", "__id"), F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id")
            .repartitionByRange("mix_position").sortWithinPartitions("mix_position"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """All rows and columns of ``docs``, sorted into the mixed order."""
    return with_position(docs, weights).drop("mix_position")
