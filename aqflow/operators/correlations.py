"""How measures move together at each station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow import config


def measure_correlations(readings: DataFrame, measures: tuple[str, ...] = config.MEASURES) -> DataFrame:
    """Pearson correlation of every pair of measures at each station, over the readings that have both.

    One row per station and pair; ``correlation`` is null with fewer than two such readings or when a
    measure never changes over them.  Each reading gives one row per pair it has, and these are
    aggregated before they are shuffled.  Spark's covariance keeps deviations from running means,
    so an offset common to all values costs no precision.
    """
    names, last = F.array(*[F.lit(m) for m in measures]), len(measures) - 1
    values = readings.select("station_id", F.array(*[F.col(m).cast("double") for m in measures]).alias("values"))
    first = values.select("station_id", "values", F.posexplode("values").alias("a", "x")).where(F.col("x").isNotNull() & (F.col("a") < last))
    pairs = first.select("station_id", "a", "x", F.posexplode(F.slice("values", F.col("a") + 2, F.lit(last))).alias("after", "y")).where("y IS NOT NULL")
    found = (pairs.groupBy("station_id", "a", (F.col("a") + F.col("after") + 1).alias("b"))
             .agg(F.count(F.lit(1)).alias("readings"), F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
                  ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_change")))
    every = values.select("station_id").distinct().select("station_id", F.explode(F.sequence(F.lit(0), F.lit(last - 1))).alias("a")).select(
        "station_id", "a", F.explode(F.sequence(F.col("a") + 1, F.lit(last))).alias("b"))
    r = F.when(F.col("both_change"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    return every.join(found, ["station_id", "a", "b"], "left").select(
        "station_id", F.get(names, F.col("a")).alias("measure_a"), F.get(names, F.col("b")).alias("measure_b"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), r.alias("correlation"))
