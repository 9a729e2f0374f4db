"""Finds export files that hold the same measurements.

Only its file name ties an export to a station, so a file saved under a wrong name brings one
station's air to another.  Files are compared by what they measured at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.joins import dimension
from aqflow.operators.stations import UNKNOWN_SITE

# A pair of files is reported from this many equal times in a hundred shared ones.
LEAST_PERCENT = 10


def _pairs(files: str) -> Column:
    """Every pair of a sorted array of file names, as structs of ``file_a`` and ``file_b``."""
    return F.flatten(F.transform(files, lambda a, i: F.transform(
        F.slice(F.col(files), i + 2, F.size(files)), lambda b: F.struct(a.alias("file_a"), b.alias("file_b")))))


def find_copied_exports(cleaned: DataFrame, measures: tuple[str, ...] = config.REQUIRED_MEASURES) -> DataFrame:
    """Pairs of files with equal ``measures`` at a tenth or more of the times that both have.

    ``same_site`` tells a file exported again from one saved under another station's name.
    Rows meet by time and values, so files that share nothing are never compared.  The files found
    together at one time are mostly those of the next time too: equal groups are counted first
    and make their pairs once.
    """
    rows = cleaned.dropna(subset=list(measures)).select("source_file", "ts", *measures).distinct()
    rows = rows.withColumn("several", F.count(F.lit(1)).over(W.partitionBy("source_file", "ts")) > 1)
    groups = (rows.groupBy("ts", *measures).agg(F.array_sort(F.collect_set("source_file")).alias("files"), F.count_if("several").alias("several"))
              .where(F.size("files") > 1))
    # Only two files that both have several rows for a time can meet there twice.
    once = groups.where("several < 2").groupBy("files").agg(F.count(F.lit(1)).alias("times")).select(F.explode(_pairs("files")).alias("pair"), "times")
    again = groups.where("several > 1").select("ts", F.explode(_pairs("files")).alias("pair")).distinct().select("pair", F.lit(1).cast("long").alias("times"))
    equal = once.unionByName(again).groupBy("pair").agg(F.sum("times").alias("equal_times")).select("pair.*", "equal_times")

    # One row per file and day with all its times keeps the join of shared times small.
    days = rows.groupBy("source_file", F.to_date("ts").alias("day")).agg(F.collect_set("ts").alias("times"))
    side = lambda x: days.select(F.col("source_file").alias(f"file_{x}"), "day", F.col("times").alias(f"times_{x}"))
    shared = (equal.join(side("a"), "file_a").join(side("b"), ["file_b", "day"]).groupBy("file_a", "file_b", "equal_times")
              .agg(F.sum(F.size(F.array_intersect("times_a", "times_b"))).alias("shared_times"))
              .where(F.col("equal_times") * 100 >= F.col("shared_times") * LEAST_PERCENT))
    sites = dimension(cleaned.select("source_file", "site_token").distinct())
    site = lambda x: sites.select(F.col("source_file").alias(f"file_{x}"), F.col("site_token").alias(f"site_{x}"))
    return shared.join(site("a"), "file_a").join(site("b"), "file_b").select(
        "file_a", "file_b", ((F.col("site_a") == F.col("site_b")) & (F.col("site_a") != UNKNOWN_SITE)).alias("same_site"), "shared_times", "equal_times")
