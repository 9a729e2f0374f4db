"""Daily roll-up of readings per station, and its reconciliation with stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.functions.columns import aqi_band, dominant_pollutant, round_half_even

DAILY_COLUMNS: tuple[str, ...] = (
    "station_id", "summary_date", "avg_pm25", "max_pm25", "avg_pm10", "avg_no2", "avg_so2",
    "avg_co", "avg_ozone", "aqi_category", "dominant_poll", "readings_count",
)
_MEANS = ("pm25", "pm10", "no2", "so2", "co", "ozone")


def daily_aggregates(readings: DataFrame) -> DataFrame:
    """Unrounded per station-day means, PM2.5 maximum and PM2.5 count (one shuffle, map-side combined)."""
    return (readings.groupBy("station_id", F.to_date("ts").alias("summary_date"))
            .agg(*[F.avg(m).alias(f"avg_{m}") for m in _MEANS],
                 F.max("pm25").alias("max_pm25"),
                 F.count("pm25").alias("readings_count")))


def finish_daily(agg: DataFrame) -> DataFrame:
    """Band and dominant pollutant from the unrounded means, then round every double half-even to 2 dp."""
    means = {m: F.col(f"avg_{m}") for m in _MEANS}
    return agg.select(
        "station_id", "summary_date",
        round_half_even("avg_pm25", 2).alias("avg_pm25"),
        round_half_even("max_pm25", 2).alias("max_pm25"),
        *[round_half_even(f"avg_{m}", 2).alias(f"avg_{m}") for m in ("pm10", "no2", "so2", "co", "ozone")],
        aqi_band(F.col("avg_pm25")).alias("aqi_category"),
        dominant_pollutant(means).alias("dominant_poll"),
        F.col("readings_count").cast("long").alias("readings_count"),
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """One summary per (station_id, calendar date), days without PM2.5 kept with count 0."""
    return finish_daily(daily_aggregates(readings))


def new_station_days(daily: DataFrame, stored_daily: DataFrame) -> DataFrame:
    """Summaries whose (station_id, summary_date) is not stored yet; stored days are never updated."""
    keys = stored_daily.select("station_id", "summary_date")
    return daily.join(keys, ["station_id", "summary_date"], "left_anti")


def daily_summary_drift(readings: DataFrame, stored_daily: DataFrame) -> DataFrame:
    """Station-days where stored summaries and a recomputation from readings disagree.

    ``missing_summary``: readings exist but no summary; ``orphan_summary``: a
    summary without readings; ``differs``: both exist but the PM2.5 count or the
    rounded PM2.5 mean differ (NULL equal only to NULL).
    """
    fresh = daily_summary(readings).select(
        "station_id", "summary_date",
        F.col("avg_pm25").alias("recomputed_avg_pm25"),
        F.col("readings_count").alias("recomputed_count"),
        F.lit(True).alias("_fresh"))
    stored = stored_daily.select(
        "station_id", "summary_date",
        F.col("avg_pm25").alias("stored_avg_pm25"),
        F.col("readings_count").cast("long").alias("stored_count"),
        F.lit(True).alias("_stored"))
    both = fresh.join(stored, ["station_id", "summary_date"], "full_outer")
    status = (F.when(F.col("_stored").isNull(), F.lit("missing_summary"))
              .when(F.col("_fresh").isNull(), F.lit("orphan_summary"))
              .when(~F.col("stored_count").eqNullSafe(F.col("recomputed_count"))
                    | ~F.col("stored_avg_pm25").eqNullSafe(F.col("recomputed_avg_pm25")), F.lit("differs")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("station_id", "summary_date", "status", "stored_avg_pm25", "recomputed_avg_pm25",
                    "stored_count", "recomputed_count"))
