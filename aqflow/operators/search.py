"""Search over stored readings: one pollutant, a date range and optionally one station.

The date range becomes a range predicate on ``ts`` (``[d_from, d_to + 1 day)``),
which Spark pushes into the Parquet scan and, on the month-partitioned
readings table, prunes whole partitions.  A station name filter is a semi
join against the station dimension, so readings are never joined row by row to
names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import round_half_even, safe_pct
from aqflow.functions.quantiles import exact_percentiles


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def check_pollutant(p: str) -> str:
    if p not in config.MEASURES:
        raise ValueError(f"unknown measure {p!r}; expected one of {', '.join(config.MEASURES)}")
    return p


def filter_search(readings: DataFrame, stations: DataFrame, d_from, d_to, station: str | None = None,
                  month_col: str | None = None) -> DataFrame:
    """Readings whose calendar date lies in [d_from, d_to], of one named station or of all.

    Without a station name every station is kept, ids missing from the
    dimension included.  ``month_col`` names a ``yyyy-MM`` partition column to
    bound as well, for tables partitioned by month.
    """
    lo, hi = _as_date(d_from), _as_date(d_to)
    # Text literals cast to timestamp_ntz stay wall-clock whatever the session or process zone.
    start = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    ts = F.col("ts")
    out = readings.where((ts >= start) & (ts < end))
    if month_col:
        out = out.where(F.col(month_col).between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m")))
    if station is not None:
        ids = stations.where(F.col("station_name") == F.lit(station)).select("station_id")
        out = out.join(ids, "station_id", "left_semi")
    return out


def station_date_series(filtered: DataFrame, p: str) -> DataFrame:
    """Raw non-null readings of one pollutant: ``ts, value`` (several rows per ts when pooled)."""
    check_pollutant(p)
    return filtered.where(F.col(p).isNotNull()).select("ts", F.col(p).cast("double").alias("value"))


def resample_hourly(filtered: DataFrame, p: str) -> DataFrame:
    """Mean per clock hour with data, labelled by the hour's start; empty hours absent."""
    check_pollutant(p)
    return (filtered.where(F.col(p).isNotNull())
            .groupBy(F.window("ts", "1 hour")["start"].alias("ts"))
            .agg(F.avg(p).alias("value")))


def resample_daily(filtered: DataFrame, p: str) -> DataFrame:
    """Mean per calendar day with data, labelled by the day at 00:00; empty days absent."""
    check_pollutant(p)
    return (filtered.where(F.col(p).isNotNull())
            .groupBy(F.to_date("ts").cast("timestamp_ntz").alias("ts"))
            .agg(F.avg(p).alias("value")))


def resample(filtered: DataFrame, p: str, granularity: str = "raw") -> DataFrame:
    """The search result at ``raw``, ``hourly`` or ``daily`` granularity."""
    if granularity == "raw":
        return station_date_series(filtered, p)
    if granularity == "hourly":
        return resample_hourly(filtered, p)
    if granularity == "daily":
        return resample_daily(filtered, p)
    raise ValueError(f"granularity must be raw, hourly or daily, not {granularity!r}")


def range_stats(filtered: DataFrame, p: str) -> DataFrame:
    """Count, mean, max, min and exact interpolated 95th percentile of the raw values (2 dp)."""
    check_pollutant(p)
    vals = filtered.where(F.col(p).isNotNull()).select(F.col(p).cast("double").alias("v"))
    basic = vals.agg(F.count(F.lit(1)).alias("records"), F.avg("v").alias("_avg"),
                     F.max("v").alias("_max"), F.min("v").alias("_min"))
    p95 = exact_percentiles(vals, "v", [0.95]).select(F.col("value").alias("_p95"), F.lit(1).alias("_k"))
    out = basic.withColumn("_k", F.lit(1)).join(p95, "_k", "left")
    return out.select("records", round_half_even("_avg", 2).alias("avg"), round_half_even("_max", 2).alias("max"),
                      round_half_even("_min", 2).alias("min"), round_half_even("_p95", 2).alias("p95"))


def exceedance_share(filtered: DataFrame, p: str, limits: dict[str, float] = config.LIMITS) -> DataFrame:
    """Share of raw values strictly above the pollutant's limit (1 dp); no row for pollutants without one."""
    check_pollutant(p)
    spark = filtered.sparkSession
    if p not in limits:
        return spark.createDataFrame([], "limit double, exceed_pct double, within_limit boolean")
    lim = float(limits[p])
    v = F.col(p)
    agg = filtered.agg(F.count(v).alias("_n"), F.count_if(v > F.lit(lim)).alias("_over"))
    return agg.select(F.lit(lim).alias("limit"),
                      round_half_even(safe_pct(F.col("_over"), F.col("_n")), 1).alias("exceed_pct"),
                      F.when(F.col("_n") > 0, F.col("_over") == 0).alias("within_limit"))


def approx_range_p95(filtered: DataFrame, p: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 95th percentile (rank error about records / accuracy)."""
    check_pollutant(p)
    v = F.col(p)
    return filtered.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(v.cast("double"), 0.95, accuracy).alias("p95_approx"))


def dataset_extent(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Search bounds: stored reading count, first and last date, and the sorted station names."""
    bounds = readings.agg(F.count(F.lit(1)).alias("readings"),
                          F.to_date(F.min("ts")).alias("first_date"), F.to_date(F.max("ts")).alias("last_date"))
    names = stations.agg(F.sort_array(F.collect_set("station_name")).alias("stations")).scalar()
    return bounds.select("readings", "first_date", "last_date",
                         F.coalesce(names, F.array().cast("array<string>")).alias("stations"))


def sort_chronological(df: DataFrame, time_col: str = "ts", within_files: bool = False) -> DataFrame:
    """Rows in time order, over the whole result or within each file about to be written.

    The first is a full shuffle, so only for final output.
    """
    return df.sortWithinPartitions(time_col) if within_files else df.orderBy(time_col)
