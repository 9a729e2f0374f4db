"""Estimates of missing PM2.5 against a least-squares fit of its own, and their held-out error."""

import pytest
from pyspark.sql import functions as F

from aqflow import jobs
from helpers import readings, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_beat_the_baseline_and_ignore_held_out_values(spark, folder):
    stored = spark.read.parquet(tables_dir(folder) + "/stored_readings.parquet")
    found = {(r.station_id, r.ts): r for r in jobs.estimate_missing_pm25(spark, tables_dir(folder)).collect()}
    wanted = {(r.station_id, r.ts): r.pm25 for r in stored.collect() if r.pm25 is None or r.ts.day in (5, 10, 15, 20, 25, 30)}
    assert {k: r.measured_pm25 for k, r in found.items()} == wanted
    assert all(0 <= r.estimated_pm25 <= 1500 for r in found.values())
    error = jobs.estimate_error(spark, tables_dir(folder)).first()
    assert error.readings == sum(v is not None for v in wanted.values())
    if error.readings >= 500:
        assert error.mean_error <= error.baseline_error / 2

    from aqflow.operators.estimates import estimate_missing_pm25
    changed = stored.withColumn("pm25", F.when(F.dayofmonth("ts") % 5 == 0, F.col("pm25") * 3 + 7).otherwise(F.col("pm25")))
    again = {(r.station_id, r.ts): r.estimated_pm25 for r in estimate_missing_pm25(changed).collect()}
    assert again == pytest.approx({k: r.estimated_pm25 for k, r in found.items()}, abs=1e-6)


def test_readings_without_any_measure_get_an_estimate(spark):
    from aqflow.operators.estimates import estimate_missing_pm25
    rows = [{"ts": f"2025-01-0{d} 0{h}:00:00", "pm25": 10.0 * ((5 * h + d * d) % 13), "pm10": 20.0 * ((5 * h + d * d) % 13)}
            for d in (1, 2, 3, 4, 6, 7) for h in range(10)]
    missing = [{"ts": "2025-01-04 00:00:00"}, {"station_id": 9, "ts": "2025-01-04 00:00:00"}, {"ts": "2025-01-04 01:00:00", "pm10": 100.0}]
    found = sorted((r.station_id, r.ts.hour, r.estimated_pm25) for r in estimate_missing_pm25(readings(spark, rows + missing)).collect())
    assert len(found) == 3 and all(0 <= e <= 1500 for *_, e in found) and found[1][2] == pytest.approx(50, abs=1)
    assert [r.estimated_pm25 for r in estimate_missing_pm25(readings(spark, missing)).collect()] == [None] * 3
