"""Key-based upsert into a month-partitioned Parquet table.

Plain Parquet has no MERGE, so an upsert rewrites the month partitions the
updates touch: stored rows of those months whose key is not updated, plus the
updates.  The merged months are first written in full beside the table
(``<table>_pending/<id>``) and only then put in place.  If a run stops while it
replaces them, the next upsert puts the complete copy in place before it does
anything else, so no stored row is lost.  Partitions the updates do not touch
are never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema`` (partition column included), empty when absent."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace_partitions(spark: SparkSession, pending: str, path: str, partition_col: str, schema: T.StructType) -> None:
    (spark.read.schema(schema).parquet(pending)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def _finish_stopped_upserts(spark: SparkSession, path: str, partition_col: str, schema: T.StructType) -> None:
    """Put complete months in place that an earlier run wrote but may not have moved."""
    folder = f"{path}_pending"
    if not _exists(spark, folder):
        return
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for found in fs.listStatus(root):
        pending = f"{folder}/{found.getPath().getName()}"
        if _exists(spark, f"{pending}/_SUCCESS") and not _exists(spark, f"{pending}/_IN_PLACE"):
            _replace_partitions(spark, pending, path, partition_col, schema)
            fs.create(spark._jvm.org.apache.hadoop.fs.Path(f"{pending}/_IN_PLACE"), True).close()


def upsert_by_partition(updates: DataFrame, path: str, keys: Sequence[str], partition_col: str,
                        schema: T.StructType) -> None:
    """Insert or replace ``updates`` rows by ``keys`` in the table at ``path``.

    ``schema`` is the table's full schema, ``partition_col`` included; every
    update row must carry its partition value.  One writer at a time.
    """
    spark = updates.sparkSession
    path = path.rstrip("/")
    _finish_stopped_upserts(spark, path, partition_col, schema)
    # Used three times below; a stream's aggregate would otherwise be computed each time.
    updates = updates.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).persist()
    try:
        # Partition values of one batch are bounded by the months it spans.
        parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not parts:
            return
        stored = read_partitioned(spark, path, schema).where(F.col(partition_col).isin(parts))
        merged = stored.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
        pending = f"{path}_pending/{uuid.uuid4().hex}"
        (merged.repartitionByRange(partition_col, *keys).sortWithinPartitions(partition_col, *keys)
         .write.partitionBy(partition_col).parquet(pending))
    finally:
        updates.unpersist()
    _replace_partitions(spark, pending, path, partition_col, schema)
    done = spark._jvm.org.apache.hadoop.fs.Path(pending)
    done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
