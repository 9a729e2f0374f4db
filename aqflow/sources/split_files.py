"""Parquet and CSV exports by Spark's own readers, in a few scans however many header rows the files have.

Both readers divide large files over tasks.  Before that, one short read of each file finds
its header row: the footer of a Parquet file, the first line of a CSV file.  Nearly every file of a large
folder may have a header row of its own, so a scan for each would be a query larger than Spark's driver can hold.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow import config
from aqflow.functions.joins import dimension
from aqflow.session import shared_dir

# Files whose headers are read at a time.
READERS = 16
_TEXTS = tuple(config.COLUMN_OF_HEADER.values())


def _file_name() -> Column:
    """Name of the file a row was read from; Spark gives it as part of a URI, in which a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _in_pool(read, paths: list[str]) -> list:
    with ThreadPoolExecutor(READERS) as pool:
        return list(pool.map(read, paths))


def _as_text(value: Column, kind: T.DataType) -> Column:
    """A typed value as text that cleaning accepts: numbers without an exponent, zoned times in UTC."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        text = value.cast("string")
        # A decimal comes with all its places.
        small = F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), r"\.?0*$", "")
        return F.when(text.contains("E"), F.coalesce(small, value.try_cast("decimal(38,0)").cast("string"))).otherwise(text)
    if isinstance(kind, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    if isinstance(kind, T.TimestampNTZType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def _first_places(headers: list[str]) -> dict[str, int]:
    """Column of the landed table to the place of its header; of equal headers the first counts."""
    places: dict[str, int] = {}
    for i, h in enumerate(headers):
        if h in config.COLUMN_OF_HEADER:
            places.setdefault(config.COLUMN_OF_HEADER[h], i)
    return places


def _known_fields(schema: T.StructType) -> dict[str, T.StructField]:
    """Fields that the landed table has, by name in lower case, as Spark looks columns up; a name in another case is kept apart by its field."""
    known = {h.lower() for h in config.COLUMN_OF_HEADER}
    return {f.name.lower(): T.StructField(f.name, f.dataType) for f in schema if f.name.lower() in known}


def scan_parquet_files(spark: SparkSession, paths: list[str]) -> tuple[list[DataFrame], dict[str, list[str]]]:
    """Frames of landed rows, and each file's headers.

    Parquet columns are found by name, so files share a scan unless they hold a column in different types.
    """
    scans: list[tuple[dict[str, T.StructField], list[str]]] = []
    headers, scan_of = {}, {}
    for path, schema in zip(paths, _in_pool(lambda p: spark.read.parquet(p).schema, paths)):
        headers[path] = schema.names
        fields = _known_fields(schema)
        key = tuple(sorted((k, f.json()) for k, f in fields.items()))
        if key not in scan_of:
            scan_of[key] = next((i for i, (held, _) in enumerate(scans) if all(held.get(k, f) == f for k, f in fields.items())), len(scans))
            if scan_of[key] == len(scans):
                scans.append(({}, []))
            scans[scan_of[key]][0].update(fields)
        scans[scan_of[key]][1].append(path)
    frames = []
    for held, group in scans:
        fields = {config.COLUMN_OF_HEADER[f.name]: f for f in held.values() if f.name in config.COLUMN_OF_HEADER}
        # A column that no file has is null.
        raw = spark.read.schema(T.StructType(list(fields.values()) or [T.StructField(config.TIMESTAMP_HEADER, T.StringType())])).parquet(*group)
        frames.append(raw.select(_file_name().alias("source_file"), F.col("_metadata.row_index").alias("row_no"),
                                 *[(_as_text(F.col(f"`{fields[c].name}`"), fields[c].dataType) if c in fields else F.lit(None).cast("string")).alias(c)
                                   for c in _TEXTS]))
    return frames, headers


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        return (jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or "").removeprefix("\ufeff")
    finally:
        stream.close()


def _with_line_ends(spark: SparkSession, paths: list[str]) -> set[str]:
    """Files in which a quoted cell holds a line end: one of their lines has an odd number of quotes."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    odd = spark.read.text(paths).where(quotes % 2 == 1).select(_file_name().alias("name")).distinct()
    names = {r["name"] for r in odd.collect()}
    return {p for p in paths if p.rsplit("/", 1)[-1] in names}


def _cells(spark: SparkSession, paths: list[str], width: int, multiline: bool) -> DataFrame:
    """Rows of CSV files with ``width`` headers as arrays of cells, with the block of the file that each was read from."""
    # Numbered columns: headers may repeat or be empty.
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.schema(schema).csv(paths, header=True, enforceSchema=True, escape='"', multiLine=multiline)
    return raw.select(F.array(*schema.names).alias("cells"), _file_name().alias("source_file"), F.col("_metadata.file_block_start").alias("block"))


def _block_starts(read: DataFrame) -> DataFrame:
    """The place in its file of each block's first row, from the row counts of the blocks before it."""
    blocks = read.groupBy("source_file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = blocks.select("source_file", F.col("block").alias("before"), F.col("rows").alias("rows_before"))
    return (blocks.join(earlier, "source_file").groupBy("source_file", "block", "first")
            .agg(F.sum(F.when(F.col("before") < F.col("block"), F.col("rows_before")).otherwise(0)).alias("start")))


def scan_csv_files(spark: SparkSession, paths: list[str]) -> tuple[list[DataFrame], dict[str, list[str]]]:
    """A frame of landed rows, and each file's headers.

    Files with equally many headers share a scan; a table of the files tells which cell belongs to which column.
    Only files with line ends inside quoted cells are read by one task each.  Blank lines are no rows.
    """
    headers = {p: next(csv.reader([line]), []) for p, line in zip(paths, _in_pool(lambda p: _first_line(spark, p), paths))}
    whole = _with_line_ends(spark, paths) if paths else set()
    groups: dict[tuple[int, bool], list[str]] = defaultdict(list)
    for path, names in headers.items():
        if names:
            groups[len(names), path in whole].append(path)
    if not groups:
        return [], headers
    # Written once: were the files read again, the blocks could be dealt to tasks in another way.
    shared_dir(spark)
    cells = reduce(DataFrame.unionAll, [_cells(spark, group, width, multiline) for (width, multiline), group in groups.items()])
    read = cells.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    places = spark.createDataFrame([(p.rsplit("/", 1)[-1], [_first_places(names).get(c) for c in _TEXTS]) for p, names in headers.items() if names],
                                   "source_file string, places array<int>")
    rows = read.join(dimension(_block_starts(read).join(places, "source_file")), ["source_file", "block"])
    return [rows.select("source_file", (F.col("at") - F.col("first") + F.col("start")).alias("row_no"),
                        *[F.get("cells", F.col("places")[i]).alias(c) for i, c in enumerate(_TEXTS)])], headers
