"""Report tables behind the overview, insight and station-comparison views.

Each function returns the small table a chart or a KPI tile is drawn from.
Station names come from the station dimension by a join on ``station_id``;
Spark broadcasts it when its size is under the broadcast threshold and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import (aqi_band, day_type, hour_label, month_key, round_half_even, safe_pct)
from aqflow.functions.quantiles import exact_percentiles
from aqflow.operators.stations import with_station_names


def category_counts(daily: DataFrame) -> DataFrame:
    """Stored station-days per AQI category (as stored), most frequent first."""
    return (daily.where(F.col("aqi_category").isNotNull())
            .groupBy(F.col("aqi_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("days"))
            .orderBy(F.desc("days"), "category"))


def monthly_band_trend(readings: DataFrame) -> DataFrame:
    """Unrounded mean PM2.5 per ``yyyy-MM`` with its AQI band; months without PM2.5 kept."""
    return (readings.groupBy(month_key("ts").alias("month"))
            .agg(F.avg("pm25").alias("avg_pm25"))
            .select("month", "avg_pm25", aqi_band("avg_pm25").alias("cat")))


def station_month_trend(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Unrounded mean PM2.5 per (``yyyy-MM``, station name); unknown station ids left out.

    Aggregating by id first keeps the join on the small aggregate; names are
    unique in the dimension, so grouping by id equals grouping by name.
    """
    per = readings.groupBy("station_id", month_key("ts").alias("month")).agg(F.avg("pm25").alias("avg_pm25"))
    return with_station_names(per, stations).select("month", "station", "avg_pm25")


def station_month_heatmap(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Station by ``yyyy-MM`` mean of stored daily PM2.5 means (unweighted, 1 dp)."""
    per = (daily.groupBy("station_id", month_key("summary_date").alias("month"))
           .agg(F.avg("avg_pm25").alias("_m")))
    return (with_station_names(per, stations)
            .select("station", "month", round_half_even("_m", 1).alias("avg_pm25")))


def station_month_matrix(heatmap: DataFrame) -> DataFrame:
    """The heatmap pivoted to one row per station and one column per month."""
    return heatmap.groupBy("station").pivot("month").agg(F.first("avg_pm25"))


def hourly_curve(readings: DataFrame) -> DataFrame:
    """Unrounded mean PM2.5 for each hour of day with an ``HH:00`` label."""
    return (readings.groupBy(F.hour("ts").alias("hour"))
            .agg(F.avg("pm25").alias("avg_pm25"))
            .select("hour", "avg_pm25", hour_label("hour").alias("label")))


def wind_bin_means(readings: DataFrame, bins=config.WIND_BINS) -> DataFrame:
    """Unrounded mean PM2.5 per right-closed wind-speed bin; ws <= 0 and above the top edge dropped."""
    ws = F.col("ws")
    label = order = None
    for i, (lo, hi, name) in enumerate(bins, start=1):
        cond = (ws > F.lit(lo)) & (ws <= F.lit(hi))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return (readings.where(ws.isNotNull() & F.col("pm25").isNotNull())
            .select(label.alias("wind_bin"), order.alias("bin_order"), "pm25")
            .where(F.col("wind_bin").isNotNull())
            .groupBy("wind_bin", "bin_order").agg(F.avg("pm25").alias("pm25"))
            .orderBy("bin_order"))


def day_type_means(readings: DataFrame) -> DataFrame:
    """Unrounded mean PM2.5 on weekdays and on weekends."""
    return readings.groupBy(day_type("ts").alias("dow_type")).agg(F.avg("pm25").alias("pm25"))


def pollutant_mix(readings: DataFrame, pollutants=config.MIX_POLLUTANTS,
                  labels=config.POLLUTANT_LABELS) -> DataFrame:
    """Mean of each main pollutant (2 dp) with its unit label; pollutants without values left out."""
    wide = readings.agg(*[F.avg(p).alias(p) for p in pollutants])
    pairs = F.array(*[F.struct(F.lit(labels[p]).alias("pollutant"), F.col(p).alias("avg")) for p in pollutants])
    return (wide.select(F.inline(pairs))
            .where(F.col("avg").isNotNull())
            .select("pollutant", round_half_even("avg", 2).alias("avg")))


def worst_day_per_station(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's stored day with the highest daily PM2.5 mean; the earliest date wins ties.

    ``max_by`` over a (mean, -date) key is a map-side combinable aggregate, so a
    station with most of the days does not end up sorted in one task.
    """
    key = F.struct(F.col("avg_pm25"), -F.unix_date("summary_date"))
    best = (daily.where(F.col("avg_pm25").isNotNull())
            .groupBy("station_id")
            .agg(F.max_by(F.struct("summary_date", "avg_pm25", "aqi_category"), key).alias("_w")))
    return (with_station_names(best, stations)
            .select("station", F.col("_w.summary_date").alias("summary_date"),
                    F.col("_w.avg_pm25").alias("avg_pm25"), F.col("_w.aqi_category").alias("aqi_category"))
            .orderBy(F.desc("avg_pm25"), "station"))


def station_ranking(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations by unrounded mean PM2.5, highest first (NULLs last, ties by name), with AQI band."""
    per = readings.groupBy("station_id").agg(F.avg("pm25").alias("avg_pm25"))
    named = with_station_names(per, stations)
    order = Window.orderBy(F.desc_nulls_last("avg_pm25"), F.asc("station"))
    return named.select("station", "avg_pm25", aqi_band("avg_pm25").alias("cat"),
                        F.row_number().over(order).alias("rank"))


def city_monthly_trend(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (city, ``yyyy-MM``): PM2.5 readings, their mean and the number of stations reporting."""
    per = (readings.groupBy("station_id", month_key("ts").alias("month"))
           .agg(F.count("pm25").alias("_c"), F.sum("pm25").alias("_s")))
    dim = stations.select("station_id", "city")
    return (per.join(dim, "station_id", "inner")
            .groupBy("city", "month")
            .agg(F.sum("_c").cast("long").alias("readings"),
                 F.try_divide(F.sum("_s"), F.sum("_c").cast("double")).alias("avg_pm25"),
                 F.count(F.lit(1)).alias("stations")))


def station_year_exceedance(daily: DataFrame, stations: DataFrame, limit: float = config.PM25_LIMIT) -> DataFrame:
    """Per station and year: stored days with a PM2.5 mean, days above the limit and their share."""
    per = (daily.groupBy("station_id", F.year("summary_date").alias("year"))
           .agg(F.count("avg_pm25").alias("summary_days"),
                F.count_if(F.col("avg_pm25") > F.lit(limit)).alias("exceed_days")))
    return (with_station_names(per, stations)
            .select(F.col("station").alias("station_name"), "year", "summary_days", "exceed_days",
                    round_half_even(safe_pct(F.col("exceed_days"), F.col("summary_days")), 1)
                    .alias("exceed_pct")))


def approx_station_month_p95(readings: DataFrame, stations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate PM2.5 95th percentile per station and month, with the exact reading count.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so its memory does not grow with the number of readings.
    """
    per = (readings.where(F.col("pm25").isNotNull())
           .groupBy("station_id", month_key("ts").alias("month"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.percentile_approx("pm25", 0.95, accuracy).alias("p95_approx")))
    return with_station_names(per, stations).select("station", "month", "readings", "p95_approx")


def station_month_p95_exact(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Exact PM2.5 95th percentile per station and month (distributed ranking, no group gathered)."""
    per = exact_percentiles(readings.withColumn("month", month_key("ts")), "pm25", [0.95], ["station_id", "month"])
    return with_station_names(per, stations).select("station", "month", F.col("n").alias("readings"),
                                                    F.col("value").alias("p95"))


def station_exceedance_matrix(readings: DataFrame, stations: DataFrame,
                              limits: dict[str, float] = config.LIMITS) -> DataFrame:
    """Per station and limited pollutant: readings, readings strictly above the limit, and their share (1 dp).

    One pass: all pollutants are counted in one aggregate per station, then
    reshaped to one row per (station, pollutant) with ``inline``.
    """
    pols = list(limits)
    aggs = []
    for p in pols:
        aggs += [F.count(p).alias(f"{p}__n"), F.count_if(F.col(p) > F.lit(float(limits[p]))).alias(f"{p}__over")]
    per = readings.groupBy("station_id").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.lit(float(limits[p])).alias("limit"),
                               F.col(f"{p}__n").alias("readings"), F.col(f"{p}__over").alias("over_limit"))
                      for p in pols])
    long = per.select("station_id", F.inline(pairs)).where(F.col("readings") > 0)
    return (with_station_names(long, stations)
            .select("station", "pollutant", "limit", "readings", "over_limit",
                    round_half_even(safe_pct(F.col("over_limit"), F.col("readings")), 1).alias("exceed_pct")))


def station_report(readings: DataFrame, daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Every station with the extent of its readings, its mean PM2.5 and band, and its days above the limit.

    Stations without readings stay, with counts of 0; readings and summaries of unknown ids are left out.
    """
    read = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"), F.to_date(F.min("ts")).alias("first_date"), F.to_date(F.max("ts")).alias("last_date"),
        F.avg("pm25").alias("avg_pm25"))
    days = daily.groupBy("station_id").agg(F.count("avg_pm25").alias("summary_days"), F.count_if(F.col("avg_pm25") > config.PM25_LIMIT).alias("exceed_days"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (stations.select("station_id", "station_name", "city").join(read, "station_id", "left").join(days, "station_id", "left")
            .select("station_id", "station_name", "city", count("readings"), "first_date", "last_date", "avg_pm25",
                    aqi_band("avg_pm25").alias("cat"), count("summary_days"), count("exceed_days")))
