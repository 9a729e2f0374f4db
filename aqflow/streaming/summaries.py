"""Streaming roll-ups kept current in upserted tables, late readings included.

Both use Spark's stateful streaming aggregation in update mode: each
micro-batch emits only the groups it changed, with their aggregate over every
reading seen so far, and the sink upserts those groups into a
month-partitioned Parquet table.  No watermark is set, because a reading that
arrives months late must still count; the state therefore keeps one entry per
group, so the RocksDB state store is used to keep it on disk rather than in
executor memory.  A replayed micro-batch recomputes the same output from the
checkpointed state, and the upsert of the same rows is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aqflow.functions.columns import month_key
from aqflow.operators.summary import DAILY_COLUMNS, finish_daily
from aqflow.sources.upsert import read_partitioned, upsert_by_partition
from aqflow.sources.warehouse import DAILY_SCHEMA, READINGS_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAILY_TABLE_SCHEMA = T.StructType(list(DAILY_SCHEMA.fields) + [T.StructField("month", T.StringType())])
HOURLY_TABLE_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()),
    T.StructField("avg_pm25", T.DoubleType()),
    T.StructField("month", T.StringType()),
])


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _start(agg: DataFrame, sink, checkpoint_dir: str, available_now: bool, processing_time: str | None):
    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_stream_daily_summary(spark: SparkSession, readings: DataFrame, summary_path: str, checkpoint_dir: str,
                               *, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep per station-day summaries of the streamed ``readings`` current in ``summary_path``.

    ``readings`` is a streaming DataFrame with ``station_id, ts`` and the measures.
    """
    use_disk_state(spark)
    agg = (readings.groupBy("station_id", F.to_date("ts").alias("summary_date"))
           .agg(*[F.avg(m).alias(f"avg_{m}") for m in ("pm25", "pm10", "no2", "so2", "co", "ozone")],
                F.max("pm25").alias("max_pm25"), F.count("pm25").alias("readings_count")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = finish_daily(batch).withColumn("month", month_key("summary_date"))
        upsert_by_partition(rows, summary_path, ["station_id", "summary_date"], "month", DAILY_TABLE_SCHEMA)

    return _start(agg, upsert, checkpoint_dir, available_now, processing_time)


def start_stream_station_hourly_means(spark: SparkSession, readings: DataFrame, table_path: str,
                                      checkpoint_dir: str, *, available_now: bool = True,
                                      processing_time: str | None = None) -> StreamingQuery:
    """Keep hourly PM2.5 counts and means per station of the streamed ``readings`` in ``table_path``."""
    use_disk_state(spark)
    agg = (readings.groupBy("station_id", F.window("ts", "1 hour")["start"].alias("hour_start"))
           .agg(F.count("pm25").alias("readings"), F.avg("pm25").alias("avg_pm25")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("month", month_key("hour_start"))
        upsert_by_partition(rows, table_path, ["station_id", "hour_start"], "month", HOURLY_TABLE_SCHEMA)

    return _start(agg, upsert, checkpoint_dir, available_now, processing_time)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, DAILY_TABLE_SCHEMA).select(*DAILY_COLUMNS)


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, HOURLY_TABLE_SCHEMA).select("station_id", "hour_start", "readings",
                                                                      "avg_pm25")


def warehouse_readings_stream(spark: SparkSession, readings_dir: str, load_prefix: str | None = None) -> DataFrame:
    """The warehouse readings table read as a stream (new files as loads append them)."""
    schema = T.StructType(list(READINGS_SCHEMA.fields)
                          + [T.StructField("load_id", T.StringType()), T.StructField("month", T.StringType())])
    df = spark.readStream.schema(schema).parquet(readings_dir)
    return df.where(F.col("load_id").startswith(load_prefix)) if load_prefix else df
