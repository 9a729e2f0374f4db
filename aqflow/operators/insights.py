"""PM2.5 insights: worst and best month and hour, day type, exceedance days and wind effect.

All fields derive from one aggregation of the readings to a (key, date, hour)
grain holding PM2.5 sums and counts, overall and for calm and windy air.  The
grain is a few thousand rows per station however many readings there are.  It is
summed by month, hour of day and day together, and one last aggregation per key
reads every field off those sums, so the readings are scanned once and nothing is
joined.  Means are sums over counts, which is what ``avg`` computes.

Insight values round half to even to one decimal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import hour_label, is_weekend, month_abbr, round_half_even

MONTH_FIELDS = ("worst_month", "worst_month_pm25", "best_month", "best_month_pm25")
HOUR_FIELDS = ("worst_hour", "worst_hour_pm25", "best_hour", "best_hour_pm25")
DAYTYPE_FIELDS = ("weekday_pm25", "weekend_pm25")
EXCEED_FIELDS = ("naaqs_exceed_days", "naaqs_exceed_pct")
WIND_FIELDS = ("calm_pm25", "windy_pm25", "wind_lift")
INSIGHT_FIELDS = MONTH_FIELDS + HOUR_FIELDS + DAYTYPE_FIELDS + EXCEED_FIELDS + WIND_FIELDS


def _r1(c: Column) -> Column:
    return round_half_even(c, 1)


def insight_grain(readings: DataFrame, keys: Sequence[str] = (),
                  calm_below: float = config.CALM_BELOW, windy_from: float = config.WINDY_FROM) -> DataFrame:
    """Sums and counts of PM2.5 per (keys, date, hour), with calm and windy subsets."""
    pm, ws = F.col("pm25"), F.col("ws")
    calm = F.when(ws.isNotNull() & (ws < F.lit(calm_below)), pm)
    windy = F.when(ws.isNotNull() & (ws >= F.lit(windy_from)), pm)
    return (readings.groupBy(*keys, F.to_date("ts").alias("_date"), F.hour("ts").alias("_hour"))
            .agg(F.sum(pm).alias("_s"), F.count(pm).alias("_c"), F.max(pm).alias("_max"),
                 F.sum(calm).alias("_calm_s"), F.count(calm).alias("_calm_c"),
                 F.sum(windy).alias("_windy_s"), F.count(windy).alias("_windy_c")))


def _period_sums(grain: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The grain's sums per key and period: each calendar month, hour of day and day."""
    periods = [("month", F.month("_date")), ("hour", F.col("_hour")), ("day", F.unix_date("_date"))]
    each = F.inline(F.array(*[F.struct(F.lit(kind).alias("_kind"), at.alias("_at")) for kind, at in periods]))
    totals = [F.sum(c).alias(c) for c in ("_s", "_c", "_calm_s", "_calm_c", "_windy_s", "_windy_c")]
    return (grain.select("*", each).groupBy(*keys, "_kind", "_at").agg(*totals, F.max("_max").alias("_max"))
            .withColumn("_mean", F.try_divide(F.col("_s"), F.col("_c").cast("double"))))


def _extremes(kind: str, label: Callable[[Column], Column], names: Sequence[str]) -> list[Column]:
    """Highest and lowest mean over periods with PM2.5; the earlier period wins ties."""
    at, mean = F.col("_at"), F.when(F.col("_kind") == kind, F.col("_mean"))
    worst = F.max_by(at, F.when(mean.isNotNull(), F.struct(mean, -at)))
    best = F.min_by(at, F.when(mean.isNotNull(), F.struct(mean, at)))
    found = F.max(mean).isNotNull()
    return [F.when(found, label(worst)).alias(names[0]), _r1(F.max(mean)).alias(names[1]),
            F.when(found, label(best)).alias(names[2]), _r1(F.min(mean)).alias(names[3])]


def _day_mean(total: str, count: str, days: Column | None = None) -> Column:
    """Mean over the readings of all days, or of those for which ``days`` holds."""
    wanted = F.col("_kind") == "day"
    if days is not None:
        wanted = wanted & days
    return F.try_divide(F.sum(F.when(wanted, F.col(total))), F.sum(F.when(wanted, F.col(count))).cast("double"))


def month_extremes(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Worst and best calendar month (years pooled) by mean PM2.5, as ``Jan`` .. ``Dec``."""
    return insights(readings, keys, fields=MONTH_FIELDS)


def hour_extremes(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Worst and best hour of day by mean PM2.5, as ``HH:00``."""
    return insights(readings, keys, fields=HOUR_FIELDS)


def exceedance_day_share(readings: DataFrame, keys: Sequence[str] = (), limit: float = config.PM25_LIMIT) -> DataFrame:
    """Dates whose pooled mean PM2.5 is above the limit, and their share of dates with any row."""
    return insights(readings, keys, fields=EXCEED_FIELDS, limit=limit)


def wind_effect(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean PM2.5 in calm (ws < 1) and windy (ws >= 3) air and their unrounded difference."""
    return insights(readings, keys, fields=WIND_FIELDS)


def insights(readings: DataFrame, keys: Sequence[str] = (), fields: Sequence[str] = INSIGHT_FIELDS,
             limit: float = config.PM25_LIMIT) -> DataFrame:
    """The insights record, one row per key (one row in all when ``keys`` is empty).

    Without keys an empty table still gives one row: NULL fields, and an exceedance
    share of 0 over a denominator of 1.
    """
    day = F.col("_kind") == "day"
    weekend = is_weekend(F.date_from_unix_date("_at"))
    exceeded = F.count_if(day & (F.col("_mean") > F.lit(limit))).cast("long")
    calm, windy = _day_mean("_calm_s", "_calm_c"), _day_mean("_windy_s", "_windy_c")
    found = _period_sums(insight_grain(readings, keys), keys).groupBy(*keys).agg(
        *_extremes("month", month_abbr, MONTH_FIELDS),
        *_extremes("hour", hour_label, HOUR_FIELDS),
        _r1(_day_mean("_s", "_c", ~weekend)).alias("weekday_pm25"),
        _r1(_day_mean("_s", "_c", weekend)).alias("weekend_pm25"),
        exceeded.alias("naaqs_exceed_days"),
        _r1(exceeded * F.lit(100.0) / F.greatest(F.count_if(day), F.lit(1))).alias("naaqs_exceed_pct"),
        _r1(calm).alias("calm_pm25"), _r1(windy).alias("windy_pm25"), _r1(calm - windy).alias("wind_lift"),
        _r1(_day_mean("_s", "_c")).alias("mean_pm25"), _r1(F.max("_max")).alias("peak_pm25"))
    return found.select(*keys, *fields)


def weekday_weekend_gap(readings: DataFrame) -> DataFrame:
    """Weekday and weekend mean PM2.5, the gap between the rounded means and the worse side."""
    base = insights(readings, fields=DAYTYPE_FIELDS)
    wd, we = F.col("weekday_pm25"), F.col("weekend_pm25")
    return base.select(
        wd, we, _r1(F.abs(wd - we)).alias("gap"),
        F.when(wd.isNotNull() & we.isNotNull() & (wd > we), F.lit("Weekday")).otherwise(F.lit("Weekend"))
        .alias("worse"))


def overview_kpis(readings: DataFrame, limit: float = config.PM25_LIMIT) -> DataFrame:
    """Headline figures: mean and peak PM2.5, the limit, month extremes and exceedance days."""
    fields = ("mean_pm25", "peak_pm25") + MONTH_FIELDS + EXCEED_FIELDS
    base = insights(readings, fields=fields, limit=limit)
    return base.select("mean_pm25", "peak_pm25", F.lit(float(limit)).alias("limit_pm25"),
                       *MONTH_FIELDS, *EXCEED_FIELDS)


def per_station_insights(readings: DataFrame) -> DataFrame:
    """The insights record for every station present in the readings, computed per station."""
    return insights(readings, ["station_id"])
