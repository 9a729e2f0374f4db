"""Readings pass through one shuffle on their way into the warehouse, and come out right."""

import re

from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import month_key
from aqflow.operators.cleaning import with_measures
from aqflow.plans.load import first_reading_per_key, not_stored, run_load
from aqflow.plans.merge import merge_split_stations
from aqflow.plans.revise import corrected_readings
from aqflow.sources.exports import FILES_SCHEMA
from aqflow.sources.warehouse import Warehouse, clustered, in_day_parts
from helpers import readings, ts


def shuffles(df):
    # Once a plan has run, it also shows how it ran.
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    return len(re.findall(r"Exchange (?:range|hash)partitioning", plan))


def test_a_correction_takes_the_newest_delivery(spark):
    stored = (readings(spark, [{"ts": "2024-01-01 00:00:00", "pm25": 1.0}, {"ts": "2024-01-01 01:00:00", "pm25": 2.0}, {"ts": "2024-01-01 02:00:00", "pm25": 3.0}])
              .withColumn("inserted_at", F.lit("2024-01-05 00:00:00").cast("timestamp")).withColumn("month", month_key("ts")))
    sent = readings(spark, [{"ts": "2024-01-01 00:00:00", "pm25": 8.0}, {"ts": "2024-01-01 01:00:00", "pm25": 2.0}, {"ts": "2024-01-01 03:00:00"}])
    late = sent.where("pm25 = 8").withColumn("pm25", F.lit(None).cast("double"))
    sent = (sent.withColumn("source_file", F.lit("a.csv")).unionByName(late.withColumn("source_file", F.lit("b.csv")))
            .withColumns({"arrived_at": F.lit("2024-02-01 00:00:00").cast("timestamp"), "row_no": F.lit(1).cast("long")}))
    found = corrected_readings(sent, stored)
    assert {(r.ts.hour, r.pm25, r.source_file, r.revised, r.added, r.inserted_at.month == 1 and r.inserted_at.year == 2024) for r in found.collect()} == {
        (0, None, "b.csv", True, False, False), (1, 2.0, "a.csv", False, False, True), (2, 3.0, None, False, False, True), (3, None, "a.csv", False, True, False)}
    assert shuffles(found) == 1


def test_a_load_looks_up_stored_keys_in_the_shuffle_that_orders_its_rows(spark):
    month = lambda rows: readings(spark, rows).withColumn("month", month_key("ts"))
    batch = month([{"ts": "2024-01-01 00:00:00", "pm25": 1.0}, {"ts": "2024-02-01 00:00:00"}, {"station_id": 2, "ts": "2024-01-01 00:00:00", "no2": 5.0}])
    new = not_stored(batch, month([{"ts": "2024-01-01 00:00:00", "pm25": 7.0}] * 2 + [{"ts": "2024-01-02 00:00:00"}]))
    assert {(r.station_id, r.ts, r.pm25, r.no2) for r in new.collect()} == {(1, ts("2024-02-01 00:00:00"), None, None), (2, ts("2024-01-01 00:00:00"), None, 5.0)}
    assert set(config.MEASURES) <= set(new.columns) and shuffles(new) == 1


def test_merging_stations_leaves_loaded_readings_in_their_order(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir + "/wh")
    wh.init()
    wh.add_stations(spark.createDataFrame([(1, "A", "site_1"), (2, "B", "site_1"), (3, "C", "site_3")], "station_id long, station_name string, source_site string")
                    .selectExpr("*", "'x' AS city", "'y' AS state", "current_timestamp() AS created_at"), "L")
    rows = readings(spark, [{"station_id": i, "ts": f"2024-01-01 0{i}:00:00", "pm25": float(i)} for i in (1, 2, 3)]).withColumn("month", month_key("ts"))
    wh.write_readings(clustered(rows, "ts"), "L")
    replaced = {}
    replace = Warehouse.replace_months

    def noted(self, table, df, *args, **kw):
        replaced[table] = kw.get("in_order", False)
        replace(self, table, df, *args, **kw)
    monkeypatch.setattr(Warehouse, "replace_months", noted)
    merge_split_stations(wh)
    assert replaced["readings"]
    assert {(r.station_id, r.pm25) for r in wh.readings().collect()} == {(1, 1.0), (1, 2.0), (3, 3.0)}


def test_a_batch_keeps_the_first_copy_of_a_reading_after_one_shuffle(spark):
    texts = [f"{m}_text" for m in config.MEASURES]
    rows = spark.createDataFrame([("b.csv", 1, 1, "5"), ("a.csv", 2, 1, "7.5"), ("a.csv", 3, 1, "9"), ("c.csv", 1, 2, "x")], "source_file string, row_no long, station_id long, t string")
    rows = rows.withColumn("ts", F.make_timestamp_ntz(F.lit(2024), "station_id", F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    timed = rows.select("source_file", "row_no", "station_id", "ts", month_key("ts").alias("month"), *[F.col("t").alias(t) for t in texts])
    first = first_reading_per_key(with_measures(clustered(timed, "ts")))
    assert {(r.station_id, r.pm25, r.source_file) for r in first.collect()} == {(1, 7.5, "a.csv"), (2, None, "c.csv")}
    assert shuffles(first) == 1


def test_a_load_writes_new_readings_without_another_shuffle(spark, scratch_dir, monkeypatch):
    files = spark.createDataFrame([("site_1_A.csv", "csv", None, 10, [config.TIMESTAMP_HEADER, *config.HEADER_OF.values()])], FILES_SCHEMA)
    registry = spark.createDataFrame([], "site_token string, display_name string, city string, state string")
    wh = Warehouse(spark, scratch_dir + "/wh")

    def load(load_id, *days):
        rows = spark.createDataFrame([("site_1_A.csv", i, f"2024-{d} 00:00:00", str(i)) for i, d in enumerate(days)], "source_file string, row_no long, ts_text string, pm25_text string")
        others = {f"{m}_text": F.lit(None).cast("string") for m in config.MEASURES if m != "pm25"}
        return {(r.ts.month, r.ts.day, r.pm25) for r in run_load(spark, wh, rows.withColumns(others), files, registry, load_id).appended_readings().collect()}

    def again(*_):
        raise AssertionError("the batch was shuffled again")
    monkeypatch.setattr("aqflow.plans.load.not_stored", again)
    assert load("L1", "01-01", "01-02", "01-01") == {(1, 1, 0.0), (1, 2, 1.0)}
    assert load("L2", "02-01", "01-02", "01-03") == {(2, 1, 0.0), (1, 3, 2.0)}
    assert {r.stored for r in wh.batch("L2").collect()} == {True, False} and wh.batch("L2").count() == 3


def test_parts_are_even_though_one_day_has_most_rows(spark):
    rows = spark.range(100_000).selectExpr("id % 7 AS station_id", "timestamp_ntz'2024-01-01' + make_dt_interval(if(id % 10 = 0, id % 300, 5), 0, 0, id % 50000) AS ts").withColumn("month", month_key("ts"))
    days = rows.groupBy(F.unix_date(F.to_date("ts")).alias("day")).count().collect()
    parts = in_day_parts(rows, "ts", days).withColumn("at", F.spark_partition_id())
    sizes = [r["count"] for r in parts.groupBy("at").count().collect()]
    assert sum(sizes) == 100_000 and len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
    assert parts.groupBy("station_id", "ts").agg(F.count_distinct("at").alias("n")).where("n > 1").isEmpty()
