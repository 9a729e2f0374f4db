"""Forecasts each station's mean PM2.5 of a day from the days before it.

The level of the whole network over the last two weeks carries the season and the weather; the
station's own ratio to that level places it above or below the others.  A station with little
history is drawn towards the network, so a new one gets the network's level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import clamp
from aqflow.functions.joins import dimension

# Days whose mean over all stations is the network's level.
LEVEL_DAYS = 14
# Days of history at which a station's own ratio counts as much as the network's.
TRUST_DAYS = 5


def daily_means(readings: DataFrame) -> DataFrame:
    """``station_id, forecast_date, actual_pm25`` of days with PM2.5, and per station the day after the last of all, without a mean."""
    means = (readings.where(F.col("pm25").isNotNull()).groupBy("station_id", F.to_date("ts").alias("forecast_date"))
             .agg(F.avg("pm25").alias("actual_pm25")))
    last = means.agg(F.date_add(F.max("forecast_date"), 1)).scalar()
    coming = means.select("station_id").distinct().select("station_id", last.alias("forecast_date"), F.lit(None).cast("double").alias("actual_pm25"))
    return means.unionByName(coming)


def _with_levels(means: DataFrame) -> DataFrame:
    """``means`` with the network's level before each day: over the last days if there are any, else over all earlier ones."""
    # One row per calendar day, so that the window over all of them stays small.
    days = means.groupBy("forecast_date").agg(F.coalesce(F.sum("actual_pm25"), F.lit(0.0)).alias("total"), F.count("actual_pm25").alias("n"))
    by_day = W.orderBy(F.unix_date("forecast_date"))
    recent, earlier = by_day.rangeBetween(-LEVEL_DAYS, -1), by_day.rangeBetween(W.unboundedPreceding, -1)
    mean = lambda window: F.try_divide(F.sum("total").over(window), F.sum("n").over(window))
    return means.join(dimension(days.select("forecast_date", F.coalesce(mean(recent), mean(earlier)).alias("level"))), "forecast_date")


def forecast_next_day_pm25(readings: DataFrame) -> DataFrame:
    """``station_id, forecast_date, actual_pm25, forecast_pm25`` of every past day and of the coming one.

    Each forecast rests on earlier days alone.  It is null only where no station has an earlier day.
    """
    earlier = W.partitionBy("station_id").orderBy("forecast_date").rowsBetween(W.unboundedPreceding, -1)
    levels = _with_levels(daily_means(readings))
    known = F.when(F.col("level").isNotNull(), F.col("actual_pm25"))
    # Sums over the station's earlier days, and over as many imagined ones at the network's level.
    own, usual = (F.coalesce(F.sum(x).over(earlier), F.lit(0.0)) for x in (known, F.col("level")))
    ratio = F.coalesce(F.try_divide(own + TRUST_DAYS * F.col("level"), usual + TRUST_DAYS * F.col("level")), F.lit(1.0))
    return levels.select("station_id", "forecast_date", "actual_pm25", clamp(F.col("level") * ratio, *config.CLAMP_RANGES["pm25"]).alias("forecast_pm25"))


def forecast_error(readings: DataFrame) -> DataFrame:
    """One row: days forecast, and the mean absolute error beside that of a baseline.

    The baseline forecasts the mean of the station's earlier days, for a station without any that of all stations.
    """
    days = forecast_next_day_pm25(readings)
    earlier = W.partitionBy("station_id").orderBy("forecast_date").rowsBetween(W.unboundedPreceding, -1)
    network = days.groupBy("forecast_date").agg(F.sum("actual_pm25").alias("total"), F.count("actual_pm25").alias("n"))
    before = W.orderBy("forecast_date").rowsBetween(W.unboundedPreceding, -1)
    network = network.select("forecast_date", F.try_divide(F.sum("total").over(before), F.sum("n").over(before)).alias("overall"))
    judged = (days.withColumn("own", F.avg("actual_pm25").over(earlier)).join(dimension(network), "forecast_date")
              .where("actual_pm25 IS NOT NULL AND forecast_pm25 IS NOT NULL"))
    error = lambda guess: F.avg(F.abs(F.col("actual_pm25") - guess))
    return judged.agg(F.count(F.lit(1)).alias("days"), error(F.col("forecast_pm25")).alias("mean_error"),
                      error(F.coalesce("own", "overall")).alias("baseline_error"))
