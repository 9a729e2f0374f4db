"""Streams: late readings update their day and hour, and a restart loses and repeats nothing."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow.plans.load import unfinished_loads
from aqflow.sources import upsert
from aqflow.sources.exports import FILES_SCHEMA
from aqflow.sources.warehouse import Warehouse
from aqflow.streaming.ingest import (EXPORT_ROWS_SCHEMA, register_manifest_stations, start_stream_ingest,
                                     stream_appended_readings)
from aqflow.streaming.summaries import (read_daily_table, read_hourly_table, start_stream_daily_summary,
                                        start_stream_station_hourly_means)
from helpers import READING_SCHEMA, readings

HEAD = ["Timestamp", "PM2.5 (µg/m³)", "PM10 (µg/m³)", "NO2 (µg/m³)", "SO2 (µg/m³)", "CO (mg/m³)", "Ozone (µg/m³)"]


def test_late_readings_update_day_and_hour(spark, scratch_dir):
    landing, table, hourly = (os.path.join(scratch_dir, x) for x in ("landing", "daily", "hourly"))
    first = readings(spark, [{"ts": "2025-01-01 10:00:00", "pm25": 10.0}, {"ts": "2025-01-01 10:15:00", "pm25": 20.0},
                             {"ts": "2025-01-02 00:00:00", "pm25": 5.0}])
    late = readings(spark, [{"ts": "2025-01-01 10:30:00", "pm25": 60.0}, {"ts": "2025-01-01 11:00:00"}])
    for i, part in enumerate((first, late)):
        part.write.mode("append").parquet(landing)
        src = spark.readStream.schema(READING_SCHEMA).parquet(landing)
        start_stream_daily_summary(spark, src, table, os.path.join(scratch_dir, "ck-daily")).awaitTermination()
        src = spark.readStream.schema(READING_SCHEMA).parquet(landing)
        start_stream_station_hourly_means(spark, src, hourly, os.path.join(scratch_dir, "ck-hourly")).awaitTermination()
    days = {r["summary_date"].day: r for r in read_daily_table(spark, table).collect()}
    assert (days[1]["avg_pm25"], days[1]["readings_count"], days[1]["max_pm25"]) == (30.0, 3, 60.0)
    assert (days[2]["avg_pm25"], days[2]["readings_count"]) == (5.0, 1)
    hours = {(r["hour_start"].day, r["hour_start"].hour): (r["readings"], r["avg_pm25"])
             for r in read_hourly_table(spark, hourly).collect()}
    assert hours == {(1, 10): (3, 30.0), (1, 11): (0, None), (2, 0): (1, 5.0)}


def export_rows(spark, name, values):
    out = []
    for i, (t, v) in enumerate(values):
        rec = {f.name: None for f in EXPORT_ROWS_SCHEMA.fields}
        rec.update(source_file=name, row_no=i, ts_text=t, pm25_text=v)
        out.append(tuple(rec[f.name] for f in EXPORT_ROWS_SCHEMA.fields))
    return spark.createDataFrame(out, EXPORT_ROWS_SCHEMA)


def test_stream_ingest_first_arrival_wins_across_restart(spark, scratch_dir):
    landing, manifest, ck = (os.path.join(scratch_dir, x) for x in ("landing", "manifest", "ck"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    files = spark.createDataFrame([
        ("z_site_7_Early.csv", "csv", dt.datetime(2025, 1, 1), 10, HEAD),
        ("a_site_7_Early.csv", "csv", dt.datetime(2025, 2, 1), 10, HEAD),
    ], "source_file string, file_format string, arrived_at timestamp, size_bytes long, headers array<string>")
    registry = spark.createDataFrame([("site_7", "Early", "C", "S", None)],
                                     "site_token string, display_name string, city string, state string, agency string")

    def rows(name, values):
        return export_rows(spark, name, values)

    files.write.parquet(manifest)
    register_manifest_stations(spark, wh, files, registry)
    # The file named "z..." lands first, so its copy of 00:00 wins although "a..." sorts first.
    rows("z_site_7_Early.csv", [("2025-01-01 00:00:00", "10"), ("2025-01-01 00:15:00", "11")]).write.parquet(landing)
    start_stream_ingest(spark, landing, manifest, registry, wh, ck).awaitTermination()
    rows("a_site_7_Early.csv", [("2025-01-01 00:00:00", "99"), ("2025-01-01 00:30:00", "12")]).write.mode(
        "append").parquet(landing)
    start_stream_ingest(spark, landing, manifest, registry, wh, ck).awaitTermination()
    start_stream_ingest(spark, landing, manifest, registry, wh, ck).awaitTermination()
    got = sorted((str(r["ts"]), r["pm25"]) for r in stream_appended_readings(wh).collect())
    assert got == [("2025-01-01 00:00:00", 10.0), ("2025-01-01 00:15:00", 11.0), ("2025-01-01 00:30:00", 12.0)]
    assert wh.stations().where(F.col("station_name") == "Early").count() == 1


def test_rows_wait_for_their_manifest_row(spark, scratch_dir):
    landing, manifest, ck = (os.path.join(scratch_dir, x) for x in ("landing", "manifest", "ck"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    registry = spark.createDataFrame([], "site_token string, display_name string, city string, state string")

    def list_file(name):
        spark.createDataFrame([(name, "csv", dt.datetime(2025, 1, 1), 10, HEAD)], FILES_SCHEMA).write.mode("append").parquet(manifest)

    def run():
        start_stream_ingest(spark, landing, manifest, registry, wh, ck).awaitTermination()
        return sorted(r["pm25"] for r in stream_appended_readings(wh).collect())

    list_file("site_1_A.csv")
    export_rows(spark, "site_1_A.csv", [("2025-01-01 00:00:00", "1")]).write.parquet(landing)
    export_rows(spark, "site_2_B.csv", [("2025-01-01 00:00:00", "2")]).write.mode("append").parquet(landing)
    assert run() == [1.0]
    # The manifest row alone starts the micro-batch that loads the waiting row.
    list_file("site_2_B.csv")
    assert run() == [1.0, 2.0]
    export_rows(spark, "site_2_B.csv", [("2025-01-01 00:15:00", "3")]).write.mode("append").parquet(landing)
    assert run() == [1.0, 2.0, 3.0]
    assert unfinished_loads(wh) == []


def test_landed_files_are_read_whatever_their_names(spark, scratch_dir):
    landing, manifest, ck = (os.path.join(scratch_dir, x) for x in ("landing", "manifest", "ck"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    registry = spark.createDataFrame([], "site_token string, display_name string, city string, state string")
    spark.createDataFrame([("site_1_A.csv", "csv", dt.datetime(2025, 1, 1), 10, HEAD)], FILES_SCHEMA).write.parquet(manifest)
    os.mkdir(landing)
    for i, name in enumerate(("a b.parquet", "a [1] 50%25+.parquet", "a 1 é{x,y}.parquet")):
        part = os.path.join(scratch_dir, f"part{i}")
        export_rows(spark, "site_1_A.csv", [(f"2025-01-01 0{i}:00:00", str(i))]).coalesce(1).write.parquet(part)
        shutil.copy(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")), os.path.join(landing, name))
    start_stream_ingest(spark, landing, manifest, registry, wh, ck).awaitTermination()
    assert sorted(r["pm25"] for r in stream_appended_readings(wh).collect()) == [0.0, 1.0, 2.0]


def test_upsert_stopped_while_replacing_a_month_loses_nothing(spark, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "table")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType()), T.StructField("month", T.StringType())])

    def put(*rows):
        upsert.upsert_by_partition(spark.createDataFrame(rows, schema), table, ["id"], "month", schema)

    def stop(spark, pending, path, *_):
        shutil.rmtree(os.path.join(path, "month=2025-01"))
        raise RuntimeError("stopped")

    put((1, 10, "2025-01"), (2, 20, "2025-01"))
    with monkeypatch.context() as m:
        m.setattr(upsert, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            put((2, 21, "2025-01"))
    put((3, 30, "2025-02"))
    put((1, 11, "2025-01"))
    got = sorted(tuple(r) for r in upsert.read_partitioned(spark, table, schema).collect())
    assert got == [(1, 11, "2025-01"), (2, 21, "2025-01"), (3, 30, "2025-02")]
