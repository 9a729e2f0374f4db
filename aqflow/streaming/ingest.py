"""Continuous load of export rows as their files land.

The landed files are a stream.  Each micro-batch is loaded as its own
load (``<prefix><batch id>``) through the same steps as a batch load, so a
micro-batch that Spark replays after a failure overwrites exactly its own
partial output: with Spark's offset and commit log in the checkpoint folder,
a stop and restart neither loses nor repeats a row.  Readings already stored
by an earlier load or micro-batch win, so of several copies of a key the first
to arrive is kept; within one micro-batch the order is (arrived_at,
source_file, row_no).

The manifest (``export_files`` rows) lands in a folder of its own and is read
again in every micro-batch.  Rows whose file it does not list yet have no
header row to check, so they wait in the warehouse; the manifest is a source of
the stream too, so its new rows start the micro-batch that takes the waiting
rows over.

Stations may be registered from the known manifest before the stream starts, numbered
as their first files arrived; a micro-batch whose files bring a name
not registered yet registers it then.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aqflow import config
from aqflow.operators.cleaning import READING_COLUMNS
from aqflow.plans.load import STREAMED, run_load
from aqflow.sources.exports import FILES_SCHEMA
from aqflow.sources.warehouse import Warehouse

EXPORT_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType()),
     T.StructField("ts_text", T.StringType())]
    + [T.StructField(f"{m}_text", T.StringType()) for m in config.MEASURES]
    + [T.StructField("remarks", T.StringType())])

_FILE_NAME = T.StructType([T.StructField("source_file", T.StringType())])
STREAM_STEPS = ("stations", "batch", "readings")
ARRIVAL_ORDER = ("arrived_at", "source_file", "row_no")


def register_manifest_stations(spark: SparkSession, warehouse: Warehouse, files: DataFrame, registry: DataFrame,
                               prefix: str = "stream-") -> None:
    """Register the stations of every file in the manifest, numbered in the order their first files arrived."""
    empty = spark.createDataFrame([], EXPORT_ROWS_SCHEMA)
    run_load(spark, warehouse, empty, files, registry, load_id=f"{prefix}stations", steps=("stations",), order_cols=ARRIVAL_ORDER)


def with_waiting_rows(warehouse: Warehouse, rows: DataFrame, files: DataFrame, load_id: str) -> DataFrame:
    """``rows`` and the earlier rows whose file ``files`` lists by now; rows of unlisted files are kept for later.

    Both decisions are written before anything is loaded, so a replay that sees a longer manifest
    loses no row.  A row that it meets twice is stored once, as any repeated reading.
    """
    def others(table: str, schema: T.StructType) -> DataFrame:
        return warehouse.read_table(table, schema=schema).where(F.col("load_id") != load_id).drop("load_id")

    if "waiting" not in warehouse.done_steps(load_id):
        listed = files.select("source_file").distinct()
        ready = (others("waiting", EXPORT_ROWS_SCHEMA).select("source_file").distinct()
                 .join(listed, "source_file", "left_semi")
                 .join(others("released", _FILE_NAME), "source_file", "left_anti"))
        warehouse.write_table(ready, "released", load_id)
        warehouse.write_table(rows.join(listed, "source_file", "left_anti"), "waiting", load_id)
        warehouse.mark_done(load_id, "waiting")
    released = warehouse.read_table("released", load_id, _FILE_NAME)
    return rows.unionByName(others("waiting", EXPORT_ROWS_SCHEMA).join(released, "source_file", "left_semi"))


def rows_of_files(names: DataFrame) -> DataFrame:
    """The export rows of the files that ``names`` has under ``path``, as Spark's file metadata writes it."""
    paths = [unquote(r["path"]) for r in names.where("path IS NOT NULL").distinct().collect()]
    if not paths:
        return names.sparkSession.createDataFrame([], EXPORT_ROWS_SCHEMA)
    # The reader takes paths for patterns.
    literal = [re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in sorted(paths)]
    return names.sparkSession.read.schema(EXPORT_ROWS_SCHEMA).parquet(*literal).select(*EXPORT_ROWS_SCHEMA.names)


def start_stream_ingest(spark: SparkSession, landing_dir: str, manifest_dir: str, registry: DataFrame,
                        warehouse: Warehouse, checkpoint_dir: str, *, prefix: str = "stream-",
                        max_files_per_trigger: int = 16, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start loading the export rows landing under ``landing_dir``, described by the files under ``manifest_dir``.

    ``available_now`` processes what has landed and stops (restart later to
    continue); otherwise the query keeps running with ``processing_time``.
    """
    # Every pass over a micro-batch reads all its columns, so it only names the files that landed.
    landed_in = (spark.readStream.schema(EXPORT_ROWS_SCHEMA)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(landing_dir).select(F.col("_metadata.file_path").alias("path")))
    listed = spark.readStream.schema(_FILE_NAME).parquet(manifest_dir).select(F.lit(None).cast("string").alias("path"))

    def load_micro_batch(batch: DataFrame, batch_id: int) -> None:
        session, load_id = batch.sparkSession, f"{prefix}{batch_id:012d}"
        files = session.read.schema(FILES_SCHEMA).parquet(manifest_dir)
        warehouse.mark_done(load_id, STREAMED)
        landed = with_waiting_rows(warehouse, rows_of_files(batch), files, load_id)
        run_load(session, warehouse, landed, files, registry, load_id=load_id, steps=STREAM_STEPS, order_cols=ARRIVAL_ORDER)

    writer = (landed_in.unionByName(listed).writeStream
              .foreachBatch(load_micro_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def stream_appended_readings(warehouse: Warehouse, prefix: str = "stream-") -> DataFrame:
    """Readings the stream has appended so far."""
    return (warehouse.readings().where(F.col("load_id").startswith(prefix))
            .select(*READING_COLUMNS))
