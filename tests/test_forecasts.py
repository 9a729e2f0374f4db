"""Forecasts rest on earlier days alone and beat the station's mean so far."""

import datetime as dt
from collections import defaultdict

import pytest

from aqflow import jobs
from aqflow.operators.forecasts import forecast_error, forecast_next_day_pm25
from aqflow.sources.tables import Tables
from helpers import readings, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_past_day_and_the_coming_one_has_a_forecast(spark, folder):
    base = tables_dir(folder)
    days = defaultdict(list)
    for r in Tables(spark, base).stored_readings.where("pm25 IS NOT NULL").collect():
        days[r.station_id, r.ts.date()].append(r.pm25)
    found = {(r.station_id, r.forecast_date): r for r in jobs.forecast_next_day_pm25(spark, base).collect()}
    coming, first = max(d for _, d in days) + dt.timedelta(1), min(d for _, d in days)
    assert set(found) == set(days) | {(s, coming) for s, _ in days}
    for key, r in found.items():
        assert r.actual_pm25 == (pytest.approx(sum(days[key]) / len(days[key])) if key in days else None)
        assert r.forecast_pm25 is None if key[1] == first else 0 <= r.forecast_pm25 <= 1500


def test_later_readings_do_not_change_a_forecast(spark):
    base, cut = tables_dir("sf0.1"), dt.date(2023, 7, 1)
    stored = Tables(spark, base).stored_readings
    whole = {(r.station_id, r.forecast_date): r.forecast_pm25 for r in forecast_next_day_pm25(stored).collect()}
    known = forecast_next_day_pm25(stored.where(f"ts < '{cut}'")).where("forecast_pm25 IS NOT NULL").collect()
    same = [r for r in known if (r.station_id, r.forecast_date) in whole]
    assert any(r.forecast_date == cut for r in same)
    assert all(r.forecast_pm25 == pytest.approx(whole[r.station_id, r.forecast_date]) for r in same)


def test_forecasts_beat_the_mean_so_far(spark):
    row, = jobs.forecast_error(spark, tables_dir("sf0.1")).collect()
    assert row.days > 500 and row.mean_error < 0.7 * row.baseline_error


def test_forecasts_of_few_readings(spark):
    assert forecast_next_day_pm25(readings(spark, [])).collect() == []
    assert forecast_error(readings(spark, [])).first().days == 0
    none = readings(spark, [{"ts": "2024-01-01 00:00"}, {"ts": "2024-01-02 00:00", "pm25": 0.0}, {"ts": "2024-01-03 00:00", "pm25": 4.0}])
    found = sorted((str(r.forecast_date), r.actual_pm25, r.forecast_pm25) for r in forecast_next_day_pm25(none).collect())
    assert found == [("2024-01-02", 0.0, None), ("2024-01-03", 4.0, 0.0), ("2024-01-04", None, pytest.approx(2.0, abs=2))]
