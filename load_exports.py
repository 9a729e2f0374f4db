"""Loads station exports into a warehouse: ``spark-submit load_exports.py EXPORTS WAREHOUSE``.

Prints what each file added, the number of files and rows of the run, and the readings and
daily summaries inserted and skipped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from aqflow.plans.load import LoadResult, load_folder, run_load
from aqflow.session import build_session
from aqflow.sources.tables import Tables
from aqflow.sources.warehouse import Warehouse

REGISTRY_SCHEMA = "site_token string, display_name string, city string, state string"


def _registry(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.read.parquet(path) if path else spark.createDataFrame([], REGISTRY_SCHEMA)


def load(spark: SparkSession, exports: str, warehouse: str, registry: str | None = None, load_id: str | None = None) -> DataFrame:
    """Run one load and return its counts: readings and station-days inserted and skipped."""
    return load_folder(spark, exports, Warehouse(spark, warehouse), _registry(spark, registry), load_id).counts()


def load_landed(spark: SparkSession, tables: str, warehouse: str, registry: str | None = None, load_id: str | None = None,
                file: str | None = None) -> tuple[LoadResult, DataFrame]:
    """Load the landed tables ``export_rows`` and ``export_files`` of a folder, or only ``file``; also returns the files covered."""
    t = Tables(spark, tables)
    rows, files = t.export_rows, t.export_files
    if file is not None:
        rows, files = (df.where(F.col("source_file") == file) for df in (rows, files))
        if files.isEmpty():
            raise FileNotFoundError(f"no landed file {file!r} in {tables}")
    return run_load(spark, Warehouse(spark, warehouse), rows, files, _registry(spark, registry), load_id=load_id), files


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("exports", help="folder or file of Parquet, CSV or XLSX exports")
    parser.add_argument("warehouse", help="root folder of the warehouse, created if absent")
    parser.add_argument("--landed", action="store_true", help="EXPORTS is a folder of the landed tables export_rows and export_files")
    parser.add_argument("--file", help="with --landed: load only this file")
    parser.add_argument("--registry", help="Parquet table of site_token, display_name, city, state; without it stations are named after their files")
    parser.add_argument("--load-id", help="id of a stopped load to finish")
    args = parser.parse_args(arguments)
    if args.file and not args.landed:
        parser.error("--file needs --landed; to load one raw file, give its path as EXPORTS")
    spark = build_session(app_name="load-exports")
    registry = _registry(spark, args.registry)
    if args.landed:
        result, files = load_landed(spark, args.exports, args.warehouse, args.registry, args.load_id, args.file)
    else:
        result = load_folder(spark, args.exports, Warehouse(spark, args.warehouse), registry, args.load_id)
        files = result.warehouse.read_table("landed_files", result.load_id)
    report = result.files(files, registry).orderBy("source_file")
    report.show(1000, truncate=False)
    report.agg(F.count(F.lit(1)).alias("files"), F.sum("rows_kept").alias("rows")).show()
    result.counts().show()


if __name__ == "__main__":
    main()
