"""Physical plans: filters and columns reach the scans, dimensions are the broadcast side,
month filters prune warehouse partitions, and no query runs Python per row."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from aqflow import jobs
from aqflow.plans.load import run_load
from aqflow.sources.tables import Tables
from helpers import tables_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_search_pushes_time_range_and_prunes_columns(spark):
    base = tables_dir("sf0.01")
    plan = plan_text(jobs.resample_hourly(spark, base, p="no2", d_from="2023-03-01", d_to="2023-03-31",
                                          station="Binobifo Gugujera Ring Road Flyover"))
    assert "GreaterThanOrEqual(ts,2023-03-01T00:00)" in plan and "LessThan(ts,2023-04-01T00:00)" in plan
    assert "ReadSchema: struct<station_id:bigint,ts:timestamp_ntz,no2:double>" in plan
    assert "LeftSemi" in plan


def test_cleaning_broadcasts_the_file_table_not_the_rows(spark):
    base = tables_dir("sf0.01")
    df = jobs.cleaned_readings(spark, base)
    df.write.mode("overwrite").format("noop").save()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    # The streamed side of the join with the export rows carries their text columns; the built side does not.
    assert "BuildRight" in plan
    assert df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("name", ["daily_summary", "monthly_pm25_trend", "per_station_insights", "range_stats",
                                  "cleaned_readings", "duplicate_reading_conflicts", "station_ranking"])
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_month_filter_prunes_warehouse_partitions(spark, scratch_dir):
    base = tables_dir("sf0.001")
    wh = jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    t = Tables(spark, base)
    run_load(spark, wh, t.export_rows, t.export_files, t.site_registry, steps=("stations", "batch", "readings"))
    plan = plan_text(wh.readings(months=["2025-01"]))
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


@pytest.mark.parametrize("name", ["overview_kpis", "per_station_insights"])
def test_insights_scan_the_readings_once(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    assert plan.count("ReadSchema:") == 1 and "Join" not in plan


def test_repeated_keys_are_found_without_the_measures(spark):
    plan = plan_text(jobs.duplicate_reading_conflicts(spark, tables_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "ts_text" in line]
    assert "LeftSemi" in plan and any("pm25_text" not in s for s in schemas)


def test_percentiles_leave_nothing_cached(spark):
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    jobs.range_stats(spark, tables_dir("sf0.001")).collect()
    assert cached() == before
