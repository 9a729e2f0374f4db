"""Estimates PM2.5 where readings lack it, by a linear regression on everything else that is known.

The regression is fitted by Spark over all readings with PM2.5, but for the days held out to
judge it.  A measure that is missing takes its mean, and a flag beside it lets the model correct
for that, so every reading gets an estimate.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import clamp
from aqflow.functions.joins import dimension

# Readings of these days of the month are never learned from.
HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)
# Keeps measures that always move together, or never move, from making the fit undetermined.
RIDGE = 1e-4

_OTHERS = tuple(m for m in config.MEASURES if m != "pm25")


def _held_out() -> Column:
    return F.dayofmonth("ts").isin(*HELD_OUT_DAYS)


def _learned_from(readings: DataFrame) -> DataFrame:
    return readings.where(~_held_out() & F.col("pm25").isNotNull())


def _station_means(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 of each station over the readings learned from: the baseline, and one input of the model."""
    return _learned_from(readings).groupBy("station_id").agg(F.avg("pm25").alias("station_mean"))


def _waves(value: Column, period: int) -> list[Column]:
    turn = value * (2 * math.pi / period)
    return [f(turn * k) for k in (1, 2) for f in (F.sin, F.cos)]


def estimate_missing_pm25(readings: DataFrame) -> DataFrame:
    """``station_id, ts, measured_pm25, estimated_pm25`` of readings without PM2.5 and of those held out.

    Estimates lie in the range PM2.5 is clamped to.  They are null only if no reading is left to learn from.
    """
    wanted = readings.where(_held_out() | F.col("pm25").isNull())
    means = _learned_from(readings).agg(*[F.avg(m).alias(m) for m in config.MEASURES]).first()
    if means["pm25"] is None:
        return wanted.select("station_id", "ts", F.col("pm25").alias("measured_pm25"), F.lit(None).cast("double").alias("estimated_pm25"))
    stations = dimension(_station_means(readings))
    known = [m for m in _OTHERS if means[m] is not None]
    inputs = [*[F.coalesce(m, F.lit(means[m])) for m in known], *[F.col(m).isNull().cast("double") for m in known],
              F.coalesce("station_mean", F.lit(means["pm25"])), *_waves(F.hour("ts"), 24), *_waves(F.month("ts"), 12)]
    names = [f"x{i}" for i in range(len(inputs))]
    table = _learned_from(readings).join(stations, "station_id", "left").select("pm25", *[x.alias(n) for x, n in zip(inputs, names)])
    fit = LinearRegression(labelCol="pm25", featuresCol="x", regParam=RIDGE).fit(VectorAssembler(inputCols=names, outputCol="x").transform(table))
    estimate = sum((x * float(w) for x, w in zip(inputs, fit.coefficients)), F.lit(float(fit.intercept)))
    return wanted.join(stations, "station_id", "left").select(
        "station_id", "ts", F.col("pm25").alias("measured_pm25"), clamp(estimate, *config.CLAMP_RANGES["pm25"]).alias("estimated_pm25"))


def estimate_error(readings: DataFrame) -> DataFrame:
    """One row: held-out readings, and the mean absolute error of their estimates beside that of the station's mean."""
    overall = _learned_from(readings).agg(F.avg("pm25")).first()[0]
    judged = estimate_missing_pm25(readings).where("measured_pm25 IS NOT NULL").join(dimension(_station_means(readings)), "station_id", "left")
    baseline = F.coalesce("station_mean", F.lit(overall).cast("double"))
    return judged.agg(F.count(F.lit(1)).alias("readings"), F.avg(F.abs(F.col("measured_pm25") - F.col("estimated_pm25"))).alias("mean_error"),
                      F.avg(F.abs(F.col("measured_pm25") - baseline)).alias("baseline_error"))
