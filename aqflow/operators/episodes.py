"""Pollution episodes: unbroken periods in which a station's 24-hour PM2.5 mean is above the limit.

The work is split by station and day, so that a station with most of the readings is spread over
many tasks.  Each day gets the readings of the day before as well, for the means.  Only the runs
that touch the start or end of a day, two a day at most, are then put together per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import aqi_band, wall_micros

DAY_MICROS = 86_400_000_000


def with_24h_mean(readings: DataFrame) -> DataFrame:
    """``station_id, day, micros, ts, mean_24h`` of every reading with PM2.5.

    The mean covers the station's readings later than 24 hours before a reading, up to itself.
    """
    own = readings.where(F.col("pm25").isNotNull()).select("station_id", "ts", "pm25", wall_micros("ts").alias("micros"), F.to_date("ts").alias("date"))
    # Every reading also counts for readings of the next day.
    spread = own.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("day", F.date_add("date", F.col("later")))
    last_day = W.partitionBy("station_id", "day").orderBy("micros").rangeBetween(1 - DAY_MICROS, 0)
    return (spread.withColumn("mean_24h", F.avg("pm25").over(last_day)).where("later = 0")
            .select("station_id", "day", "micros", "ts", "mean_24h"))


def exceedance_episodes(readings: DataFrame, limit: float = config.PM25_LIMIT) -> DataFrame:
    """Longest runs of successive readings whose 24-hour mean is above ``limit``, less than 24 hours apart.

    One row per episode: its first and last reading time, its readings, the highest 24-hour mean and that mean's AQI band.
    """
    day = W.partitionBy("station_id", "day").orderBy("micros")
    over = F.col("mean_24h") > limit
    # Readings over the limit with equally many others before them that day form a run.
    numbered = with_24h_mean(readings).select(
        "*", F.count_if(~over).over(day).alias("run"), F.lag("micros").over(day).isNull().alias("first"), F.lead("micros").over(day).isNull().alias("last"))
    runs = numbered.where(over).groupBy("station_id", "day", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min("micros").alias("start"), F.max("micros").alias("end"),
        F.count(F.lit(1)).alias("readings"), F.max("mean_24h").alias("peak_24h"), F.max("first").alias("first"), F.max("last").alias("last"))
    edges = runs.where("first OR last")
    station = W.partitionBy("station_id").orderBy("start")
    goes_on = F.col("first") & F.lag("last").over(station) & (F.col("start") - F.lag("end").over(station) < DAY_MICROS)
    joined = (edges.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("episode", F.sum("opens").over(station))
              .groupBy("station_id", "episode").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                                    F.sum("readings").alias("readings"), F.max("peak_24h").alias("peak_24h")))
    columns = ("station_id", "start_ts", "end_ts", "readings", "peak_24h")
    return (runs.where("NOT (first OR last)").select(*columns).unionByName(joined.select(*columns))
            .select("*", aqi_band("peak_24h").alias("category")))
