"""A load that stops midway and is resumed leaves the same tables as an uninterrupted load."""

import re

import pytest
from pyspark.sql import functions as F

from aqflow import config, jobs
from aqflow.operators.cleaning import READING_COLUMNS
from aqflow.operators.summary import DAILY_COLUMNS
from aqflow.plans.load import STEPS, resume_load, run_load, unfinished_loads
from aqflow.sources.tables import Tables
from helpers import tables_dir


def snapshot(wh):
    return (sorted(tuple(r) for r in wh.readings().select(*READING_COLUMNS).collect()),
            sorted(tuple(r) for r in wh.daily_summary().select(*DAILY_COLUMNS).collect()),
            sorted(tuple(r) for r in wh.stations().select("station_id", "station_name", "source_site").collect()))


@pytest.mark.parametrize("stop_after", ["stations", "batch", "partial_readings", "daily_summary"])
def test_resume_equals_uninterrupted(spark, scratch_dir, stop_after):
    base = tables_dir("sf0.001")
    t = Tables(spark, base)
    whole = jobs.open_warehouse(spark, base, scratch_dir + "/whole")
    run_load(spark, whole, t.export_rows, t.export_files, t.site_registry, load_id="L")

    wh = jobs.open_warehouse(spark, base, scratch_dir + "/stopped")
    steps = {"stations": ("stations",), "batch": ("stations", "batch"),
             "partial_readings": ("stations", "batch"),
             "daily_summary": ("stations", "batch", "readings", "daily_summary")}[stop_after]
    wh.plan_steps("L", STEPS)
    run_load(spark, wh, t.export_rows, t.export_files, t.site_registry, load_id="L", steps=steps)
    if stop_after == "partial_readings":
        # Some months of readings written without committing the step, as a crashed writer leaves them.
        part = wh.batch("L")
        first = sorted(r["month"] for r in part.select("month").distinct().collect())[:2]
        wh.write_readings(part.where(F.col("month").isin(first)), "L")
    assert unfinished_loads(wh) == ["L"]
    resume_load(spark, wh, "L", t.export_rows, t.export_files, t.site_registry)
    assert unfinished_loads(wh) == []
    assert snapshot(wh) == snapshot(whole)


def test_load_counts_and_init(spark, scratch_dir):
    from aqflow.sources.warehouse import Warehouse
    base = tables_dir("sf0.001")
    t = Tables(spark, base)
    empty = Warehouse(spark, scratch_dir + "/empty")
    empty.init()
    assert empty.readings().count() == 0 and empty.stations().count() == 0
    wh = jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    res = run_load(spark, wh, t.export_rows, t.export_files, t.site_registry, steps=("stations", "batch", "readings", "daily_summary"))
    c = res.counts().first()
    assert c["readings_inserted"] == res.appended_readings().count() and c["readings_skipped"] >= 0
    assert c["days_inserted"] == res.appended_daily().count() and c["days_skipped"] >= 0
    again = run_load(spark, wh, t.export_rows, t.export_files, t.site_registry, steps=("stations", "batch", "readings", "daily_summary"))
    c2 = again.counts().first()
    assert c2["readings_inserted"] == 0 and c2["readings_skipped"] == c["readings_inserted"] + c["readings_skipped"]


def test_stations_keep_their_ids_when_another_load_comes_between(spark, scratch_dir, monkeypatch):
    from aqflow.sources.exports import FILES_SCHEMA, ROWS_SCHEMA
    from aqflow.sources.warehouse import Warehouse
    registry = spark.createDataFrame([], "site_token string, display_name string, city string, state string")
    rows = spark.createDataFrame([], ROWS_SCHEMA)
    wh = Warehouse(spark, scratch_dir + "/wh")

    def load(load_id, *names):
        files = spark.createDataFrame([(f"site_{n}_{n}.csv", "csv", None, 1, ["Timestamp", *[h for _, h in config.MEASURE_HEADERS]]) for n in names], FILES_SCHEMA)
        run_load(spark, wh, rows, files, registry, load_id=load_id, steps=("stations",))

    def stop(*_):
        raise RuntimeError("stopped")

    wh.plan_steps("first", ("stations",))
    with monkeypatch.context() as m:
        m.setattr(wh, "mark_done", stop)
        with pytest.raises(RuntimeError):
            load("first", "1", "2")
    load("second", "3")
    assert unfinished_loads(wh) == ["first"]
    load("first", "1", "2")
    assert unfinished_loads(wh) == []
    assert sorted((r["station_id"], r["station_name"]) for r in wh.stations().collect()) == [(1, "1"), (2, "2"), (3, "3")]


def test_reports_cover_a_loaded_warehouse(spark, scratch_dir):
    base = tables_dir("sf0.001")
    t = Tables(spark, base)
    wh = jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    new = run_load(spark, wh, t.export_rows, t.export_files, t.site_registry).appended_readings()
    assert new.count() > 0
    days = jobs.daily_summary(spark, wh).agg(F.sum("readings_count")).first()[0]
    assert days == wh.readings().where("pm25 is not null").count()
    assert jobs.range_stats(spark, wh).first()["records"] == days
    found = jobs.station_date_series(spark, wh, d_from="2024-03-05", d_to="2024-04-02")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert any("month" in line for line in re.findall(r"PartitionFilters: \[([^\]]*)\]", plan))
    for job in (jobs.station_ranking, jobs.worst_day_per_station, jobs.overview_kpis, jobs.station_data_gaps, jobs.city_monthly_trend):
        assert job(spark, wh).count() > 0
