"""Reunites stations that loads split over several ids.

A load knows a station by its name alone, so a site that is exported again, renamed or registered later
gets a second id.  Stations of one site become the one with the smallest id: it takes over the
others' readings, and their names lead to it from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from aqflow.functions.columns import month_key
from aqflow.functions.joins import dimension
from aqflow.operators.stations import UNKNOWN_SITE
from aqflow.plans.load import months_of, new_load_id
from aqflow.plans.revise import rewrite_days
from aqflow.sources.warehouse import READINGS_SCHEMA, SEED_LOAD, Warehouse, clustered

_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)


def kept_stations(stations: DataFrame) -> DataFrame:
    """``station_id, station_name, kept_id``: the smallest id with exactly the same known ``source_site``."""
    known = F.col("source_site").isNotNull() & (F.col("source_site") != UNKNOWN_SITE)
    # One row per station; a site has few.
    same = F.min("station_id").over(W.partitionBy("source_site"))
    return stations.select("station_id", "station_name", F.when(known, same).otherwise(F.col("station_id")).alias("kept_id"))


def merge_split_stations(wh: Warehouse, load_id: str | None = None) -> DataFrame:
    """Merge the stations of each site; returns per station where it went and how many readings moved or were dropped.

    Where several ids have a reading for one time, that of the smallest id stays.  Days that gained
    readings are summarised anew, and summaries of merged ids go.  A second run finds nothing to merge.
    """
    load_id = load_id or new_load_id()
    if "merge" not in wh.done_steps(load_id):
        wh.write_table(kept_stations(wh.stations()), "merges", load_id)
        wh.mark_done(load_id, "merge")
    merges = wh.read_table("merges", load_id).drop("load_id")
    gone = merges.where("station_id != kept_id")
    if gone.isEmpty():
        return merges.select("*", F.lit(0).cast("long").alias("moved"), F.lit(0).cast("long").alias("dropped"))

    groups = merges.join(gone.select("kept_id").distinct(), "kept_id", "left_semi").select("station_id", "kept_id")
    if "moves" not in wh.done_steps(load_id):
        months = months_of(wh.readings().join(dimension(gone.select("station_id")), "station_id", "left_semi"))
        own = wh.readings(months=months).join(dimension(groups), "station_id")
        first = own.groupBy("kept_id", "ts", "month").agg(F.min(F.struct(*_COLUMNS[:1], *_COLUMNS[2:])).alias("first"), F.collect_set("station_id").alias("ids"))
        wh.write_moves(first.select("ts", "month", "kept_id", "first.*", "ids"), load_id)
        wh.mark_done(load_id, "moves")
    moves = wh.moves(load_id)
    months = months_of(moves)
    if "readings" not in wh.done_steps(load_id):
        others = wh.readings(months=months).join(dimension(groups.select("station_id")), "station_id", "left_anti")
        # Loads have written their readings in order; only those stored before the first load need a shuffle.
        loaded = others.where(F.col("load_id") != SEED_LOAD).select(*_COLUMNS)
        adopted = clustered(others.where(F.col("load_id") == SEED_LOAD).select("month", *_COLUMNS), "ts").select(*_COLUMNS)
        merged = moves.select(F.col("kept_id").alias("station_id"), *_COLUMNS[1:])
        wh.replace_months("readings", loaded.unionByName(adopted).unionByName(merged), load_id, months, in_order=True)
        wh.mark_done(load_id, "readings")
    if "daily_summary" not in wh.done_steps(load_id):
        summaries = wh.daily_summary().join(dimension(gone.select("station_id")), "station_id", "left_semi").select("station_id", "summary_date")
        grown = moves.where("station_id != kept_id").select(F.col("kept_id").alias("station_id"), F.to_date("ts").alias("summary_date"))
        days = summaries.unionByName(grown).distinct().checkpoint()
        rewrite_days(wh, days, months_of(days.select(month_key("summary_date").alias("month"))), load_id)
        wh.mark_done(load_id, "daily_summary")
    if "aliases" not in wh.done_steps(load_id):
        wh.merge_stations(gone, load_id)
        wh.mark_done(load_id, "aliases")
    counts = (moves.select("kept_id", F.col("station_id").alias("winner"), F.explode("ids").alias("station_id")).where("station_id != kept_id")
              .groupBy("station_id").agg(F.count_if(F.col("station_id") == F.col("winner")).alias("moved"), F.count_if(F.col("station_id") != F.col("winner")).alias("dropped")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return merges.join(counts, "station_id", "left").select("station_id", "station_name", "kept_id", count("moved"), count("dropped"))
