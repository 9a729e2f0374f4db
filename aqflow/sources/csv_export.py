"""Export of a search result as one CSV file with a header row."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.operators.search import sort_chronological
from aqflow.session import shared_dir

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_file_name(prefix: str, p: str, d_from, d_to) -> str:
    """``<prefix>_<p>_<d_from>_<d_to>.csv`` with ISO dates."""
    def iso(d):
        return d.isoformat() if isinstance(d, dt.date) else str(d)
    return f"{prefix}_{p}_{iso(d_from)}_{iso(d_to)}.csv"


def sorted_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in time order, sorted by many tasks and stored, so that reading them one after another sorts nothing."""
    shared_dir(rows.sparkSession)
    return sort_chronological(rows).checkpoint()


def write_single_csv(result: DataFrame, folder: str, file_name: str, value_header: str) -> str:
    """Write ``ts, value`` rows in time order to ``folder/file_name`` as one CSV file with header ``ts,<value_header>``.

    An existing file is an error, never overwritten.

    The rows are computed and sorted in parallel; only the final write is one task, since
    the output is one file, and it holds no more than a few rows at a time.  Spark writes into a fresh
    staging folder, whose single part file is then renamed into place and the staging folder removed.
    """
    spark = result.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(target.toString())
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (sorted_parts(result.select("ts", F.col("value").alias(value_header))).coalesce(1)
     .write.option("header", True).option("timestampNTZFormat", TS_FORMAT).csv(staging))
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staged.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if parts:
        fs.rename(parts[0], target)
    else:
        out = fs.create(target)
        out.write(bytearray(f"ts,{value_header}\n", "utf-8"))
        out.close()
    fs.delete(staged, True)
    return target.toString()


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported search file read back as ``ts, value``."""
    return (spark.read.schema("ts timestamp_ntz, value double").option("header", True)
            .option("timestampNTZFormat", TS_FORMAT).csv(path))
