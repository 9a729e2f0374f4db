"""Data-quality views: availability per month, per-pollutant completeness, measure statistics.

Each is one wide aggregate over a single scan (all pollutants at once), then
reshaped with ``inline`` into one row per pollutant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import month_abbr, round_half_even, safe_pct
from aqflow.functions.quantiles import exact_percentiles


def availability_matrix(readings: DataFrame, pollutants=config.QUALITY_POLLUTANTS) -> DataFrame:
    """Percentage of stored rows with a value, per pollutant and calendar month (years pooled, 1 dp)."""
    per = readings.groupBy(F.month("ts").alias("month_no")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(p).alias(p) for p in pollutants])
    pairs = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("_valid")) for p in pollutants])
    return (per.select("month_no", "_rows", F.inline(pairs))
            .select("pollutant", F.col("month_no").cast("int").alias("month_no"),
                    month_abbr("month_no").alias("month"),
                    round_half_even(safe_pct(F.col("_valid"), F.col("_rows")), 1).alias("availability")))


def availability_pivot(matrix: DataFrame) -> DataFrame:
    """The availability matrix as one row per pollutant and one column per month present."""
    return matrix.groupBy("pollutant").pivot("month").agg(F.first("availability"))


def pollutant_completeness(readings: DataFrame, pollutants=config.QUALITY_POLLUTANTS,
                           labels=config.POLLUTANT_LABELS) -> DataFrame:
    """Per pollutant: rows, valid and missing values, availability (1 dp), mean and max (2 dp)."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for p in pollutants:
        aggs += [F.count(p).alias(f"{p}__n"), F.avg(p).alias(f"{p}__avg"), F.max(p).alias(f"{p}__max")]
    wide = readings.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.lit(labels[p]).alias("label"),
                               F.col(f"{p}__n").alias("valid"), F.col(f"{p}__avg").alias("_avg"),
                               F.col(f"{p}__max").cast("double").alias("_max"))
                      for p in pollutants])
    return (wide.select("_total", F.inline(pairs))
            .select("pollutant", "label", F.col("_total").alias("total"), "valid",
                    (F.col("_total") - F.col("valid")).alias("missing"),
                    round_half_even(safe_pct(F.col("valid"), F.col("_total")), 1).alias("availability"),
                    round_half_even("_avg", 2).alias("mean"), round_half_even("_max", 2).alias("max")))


def describe_measures(readings: DataFrame, measures=config.MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of every measure (unrounded).

    Moments come from one wide aggregate; quartiles from the distributed exact
    percentile, over the readings unpivoted to (measure, value).
    """
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"{m}__count"), F.avg(m).alias(f"{m}__mean"),
                 F.stddev_samp(m).alias(f"{m}__stddev"), F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    wide = readings.agg(*aggs)
    moments = wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__count").alias("count"), F.col(f"{m}__mean").alias("mean"),
                 F.col(f"{m}__stddev").alias("stddev"), F.col(f"{m}__min").cast("double").alias("min"),
                 F.col(f"{m}__max").cast("double").alias("max"))
        for m in measures])))
    long = readings.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))
    q = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["measure"])
    quart = q.groupBy("measure").agg(*[F.max(F.when(F.col("prob") == F.lit(p), F.col("value"))).alias(n)
                                       for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return (moments.join(quart, "measure", "left")
            .select("measure", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"))


def station_data_gaps(readings: DataFrame, slots_per_day: int = 96) -> DataFrame:
    """Per station and day with readings: 15-minute slots present, slots missing, and PM2.5 coverage.

    Readings are unique per (station_id, ts), so rows on a 15-minute boundary
    count slots.  Days without any row are not listed (they have no reading to
    anchor them); ``missing_slots`` measures gaps inside reporting days.
    """
    on_slot = (F.minute("ts") % 15 == 0) & (F.second("ts") == 0)
    per = readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.count_if(on_slot).alias("slots"),
        F.count_if(on_slot & F.col("pm25").isNotNull()).alias("pm25_slots"))
    return per.select("station_id", "day", F.col("slots").cast("long").alias("slots"),
                      (F.lit(slots_per_day) - F.col("slots")).cast("long").alias("missing_slots"),
                      round_half_even(safe_pct(F.col("pm25_slots"), F.lit(slots_per_day)), 1)
                      .alias("pm25_coverage_pct"))
