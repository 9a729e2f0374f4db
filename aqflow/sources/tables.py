"""Readers for the landed-export and warehouse tables kept as Parquet.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reads are lazy:
Spark prunes columns and pushes filters into the scan for whatever a query
uses downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_ROWS = "export_rows"
EXPORT_FILES = "export_files"
SITE_REGISTRY = "site_registry"
STORED_STATIONS = "stored_stations"
STORED_READINGS = "stored_readings"
STORED_DAILY = "stored_daily"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def spread(table: DataFrame) -> DataFrame:
    """Spread a table over all cores when its files give fewer splits than that.

    Large tables have far more splits than cores and are left as they are; only one
    of a few big row groups pays for the extra shuffle.  Meant for tables as read:
    counting the splits of a computed frame could run its shuffles.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < cores else table


class Tables:
    """The tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
