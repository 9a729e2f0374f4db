"""The ten standing analysis questions over stored readings and daily summaries.

These round half away from zero, as SQL does; the daily summaries and
insights round half to even.  Every query is a grouped aggregate whose output
has at most a few thousand rows, so any windows run after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import day_type, month_key, round_half_up, safe_pct, wind_class


def monthly_pm25_trend(readings: DataFrame) -> DataFrame:
    """Per ``yyyy-MM``: mean and peak PM2.5 (2 dp) and the number of readings with PM2.5."""
    return (readings.where(F.col("pm25").isNotNull())
            .groupBy(month_key("ts").alias("month"))
            .agg(round_half_up(F.avg("pm25"), 2).alias("avg_pm25"),
                 round_half_up(F.max("pm25"), 2).alias("peak_pm25"),
                 F.count(F.lit(1)).alias("readings")))


def hourly_pm25_profile(readings: DataFrame) -> DataFrame:
    """Per hour of day, over readings with PM2.5: mean PM2.5, PM10 and NO2 (2 dp)."""
    return (readings.where(F.col("pm25").isNotNull())
            .groupBy(F.hour("ts").alias("hour_of_day"))
            .agg(*[round_half_up(F.avg(m), 2).alias(f"avg_{m}") for m in ("pm25", "pm10", "no2")]))


def exceedance_days_top(daily: DataFrame, k: int = 30, limit: float = config.PM25_LIMIT) -> DataFrame:
    """The ``k`` worst station-days whose stored mean is above the limit, ties by date then station."""
    return (daily.where(F.col("avg_pm25") > F.lit(limit))
            .orderBy(F.desc("avg_pm25"), F.asc("summary_date"), F.asc("station_id"))
            .limit(k)
            .select("summary_date", round_half_up("avg_pm25", 2).alias("daily_avg_pm25"), "aqi_category"))


def worst_readings_top(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest PM2.5 readings with their other main pollutants, ties by time then station."""
    return (readings.where(F.col("pm25").isNotNull())
            .orderBy(F.desc("pm25"), F.asc("ts"), F.asc("station_id"))
            .limit(k)
            .select("ts", "pm25", "pm10", "no2", "so2", "co", "ozone"))


def pm25_no2_by_hour(readings: DataFrame) -> DataFrame:
    """Per two-digit hour text, over readings with both PM2.5 and NO2: their means (2 dp)."""
    return (readings.where(F.col("pm25").isNotNull() & F.col("no2").isNotNull())
            .groupBy(F.format_string("%02d", F.hour("ts")).alias("hour"))
            .agg(round_half_up(F.avg("pm25"), 2).alias("avg_pm25"),
                 round_half_up(F.avg("no2"), 2).alias("avg_no2"))
            .select("avg_pm25", "avg_no2", "hour"))


def missing_by_month(readings: DataFrame) -> DataFrame:
    """Per ``yyyy-MM``: stored rows, rows lacking PM2.5 or PM10, and PM2.5 availability (1 dp)."""
    return (readings.groupBy(month_key("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_slots"),
                 F.count_if(F.col("pm25").isNull()).alias("missing_pm25"),
                 F.count_if(F.col("pm10").isNull()).alias("missing_pm10"),
                 F.count("pm25").alias("_present"))
            .select("month", "total_slots", "missing_pm25", "missing_pm10",
                    round_half_up(safe_pct(F.col("_present"), F.col("total_slots")), 1)
                    .alias("pm25_availability_pct")))


def wind_category_pm25(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 (2 dp) and readings per left-closed wind class, highest mean first."""
    return (readings.where(F.col("ws").isNotNull() & F.col("pm25").isNotNull())
            .groupBy(wind_class("ws").alias("wind_category"))
            .agg(round_half_up(F.avg("pm25"), 2).alias("avg_pm25"), F.count(F.lit(1)).alias("readings"))
            .orderBy(F.desc("avg_pm25")))


def day_type_comparison(readings: DataFrame) -> DataFrame:
    """Weekday against weekend means of PM2.5, NO2 and CO (2 dp) over readings with PM2.5."""
    return (readings.where(F.col("pm25").isNotNull())
            .groupBy(day_type("ts").alias("day_type"))
            .agg(*[round_half_up(F.avg(m), 2).alias(f"avg_{m}") for m in ("pm25", "no2", "co")],
                 F.count(F.lit(1)).alias("readings")))


def rolling_7day_pm25(readings: DataFrame, days: int = 7) -> DataFrame:
    """Daily pooled PM2.5 mean and the mean of the last ``days`` daily means that have data.

    The frame counts dates with PM2.5, not calendar days.  The daily table has
    one row per date, so the ordered window runs over a few thousand rows.
    """
    daily = (readings.where(F.col("pm25").isNotNull())
             .groupBy(F.to_date("ts").alias("day"))
             .agg(F.avg("pm25").alias("_mean")))
    frame = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return (daily.withColumn("_roll", F.avg("_mean").over(frame))
            .select("day", round_half_up("_mean", 2).alias("daily_avg"),
                    round_half_up("_roll", 2).alias("rolling_7day_avg")))


def category_share(daily: DataFrame) -> DataFrame:
    """Station-days per stored AQI category and its share of all categorised days (1 dp)."""
    counts = (daily.where(F.col("aqi_category").isNotNull())
              .groupBy("aqi_category").agg(F.count(F.lit(1)).alias("days")))
    total = counts.agg(F.sum("days")).scalar()
    return (counts.select("aqi_category", "days",
                          round_half_up(safe_pct(F.col("days"), total), 1).alias("pct"))
            .orderBy(F.desc("days")))
