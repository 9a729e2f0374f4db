"""Jobs that write a table return what a reader of that table sees."""

import os

import pytest

from aqflow import jobs
from aqflow.functions.columns import parse_number
from aqflow.sources.exports import list_export_files, union_exports
from helpers import tables_dir
from pyspark.sql import functions as F


def test_audit_and_quarantine_are_written(spark, scratch_dir):
    base = tables_dir("sf0.001")
    for name in ("ingest_audit", "rejected_export_rows"):
        path = os.path.join(scratch_dir, name)
        returned = getattr(jobs, name)(spark, base, target=path)
        written = spark.read.parquet(path)
        assert written.count() > 0 and returned.exceptAll(written).isEmpty() and written.columns == returned.columns


def test_a_number_before_a_line_end_is_not_a_number(spark):
    df = spark.createDataFrame([("12.5\n",), ("12.5",)], "v string")
    assert [r[0] for r in df.select(parse_number(F.col("v"))).collect()] == [None, 12.5]


def test_suffixes_match_in_any_case(spark, scratch_dir):
    for name in ("a.CSV", "b.csv", "c.Parquet", "d.txt"):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("x")
    found = {os.path.basename(r.path) for r in list_export_files(spark, scratch_dir).select("path").collect()}
    assert found == {"a.CSV", "b.csv", "c.Parquet"}


def test_search_results_are_written_as_one_csv_file_in_time_order(spark, scratch_dir):
    found = jobs.export_search_csv(spark, tables_dir("sf0.001"), "no2", "2023-01-01", "2025-12-31", target=scratch_dir)
    name, = [n for n in os.listdir(scratch_dir) if not n.startswith(".")]
    assert name == "search_no2_2023-01-01_2025-12-31.csv"
    with open(os.path.join(scratch_dir, name)) as f:
        header, *lines = f.read().splitlines()
    times = [line.split(",")[0] for line in lines]
    assert header == "ts,no2" and times == sorted(times) and len(times) == found.count() > 0
    with pytest.raises(FileExistsError):
        jobs.export_search_csv(spark, tables_dir("sf0.001"), "no2", "2023-01-01", "2025-12-31", target=scratch_dir)


def test_union_keeps_repeats_and_fills_absent_columns(spark):
    both = union_exports([spark.createDataFrame([(1, "a")], "x int, y string"), spark.createDataFrame([(1,), (1,)], "x int")])
    assert sorted(map(tuple, both.collect()), key=str) == [(1, "a"), (1, None), (1, None)]


def test_a_csv_export_is_sorted_in_parts_and_written_in_time_order(spark, scratch_dir):
    from aqflow.sources.csv_export import sorted_parts, write_single_csv
    rows = spark.range(5000, numPartitions=6).selectExpr("timestamp_ntz'2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, (id * 7919) % 5000) AS ts", "id / 2 AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = sorted_parts(rows).groupBy(F.spark_partition_id()).count().collect()
        path = write_single_csv(rows, scratch_dir, "parts.csv", "pm25")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 2500
    with open(path.removeprefix("file:")) as f:
        header, *lines = f.read().splitlines()
    assert header == "ts,pm25" and len(lines) == 5000 and lines == sorted(lines)
