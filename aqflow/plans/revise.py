"""Corrects a warehouse from newer exports: the newest delivery of a reading replaces the stored one.

A load never changes what is stored.  When stations export a period again with better values, this
job takes them over instead: of all deliveries for a station and time the newest counts, stored
readings are replaced or added, and the summaries of all days with a delivery are built anew.
Only months in which something differs are written again, so a second run writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import month_key
from aqflow.functions.joins import dimension
from aqflow.operators import cleaning, stations, summary
from aqflow.plans.load import months_of, new_load_id, station_candidates
from aqflow.sources.warehouse import Warehouse, clustered

STEPS = ("stations", "readings", "daily_summary")


def corrected_readings(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """All readings of ``stored`` and ``deliveries`` with the newest delivery of each in place of the stored one.

    The delivery with the greatest (arrived_at, source_file, row_no) counts; its ``source_file`` is null where there
    is none.  ``revised`` and ``added`` tell whether it changed a stored reading or is new.  One shuffle brings both sides
    together in the order in which they are stored.
    """
    key = ["month", "station_id", "ts"]
    new = deliveries.select(month_key("ts").alias("month"), *key[1:], F.struct("arrived_at", "source_file", "row_no", *config.MEASURES).alias("new"))
    old = stored.select(*key, F.struct("inserted_at", *config.MEASURES).alias("old"))
    both = clustered(new.unionByName(old, allowMissingColumns=True), "ts").groupBy(*key).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    delivered, known = F.col("new").isNotNull(), F.col("old").isNotNull()
    values = lambda side: F.struct(*[F.col(f"{side}.{m}") for m in config.MEASURES])
    marked = both.select("*", (delivered & known & ~values("new").eqNullSafe(values("old"))).alias("revised"), (~known).alias("added"))
    return marked.select(
        *key, *[F.when(delivered, F.col(f"new.{m}")).otherwise(F.col(f"old.{m}")).alias(m) for m in config.MEASURES],
        F.when(F.col("revised") | F.col("added"), F.current_timestamp()).otherwise(F.col("old.inserted_at")).alias("inserted_at"),
        "new.source_file", "revised", "added")


def rewrite_days(wh: Warehouse, days: DataFrame, months: list[str], load_id: str) -> None:
    """Build the summaries of ``days(station_id, summary_date)`` anew; days left without readings lose theirs."""
    readings = wh.readings(months=months).withColumn("summary_date", F.to_date("ts"))
    # Used three times below, and far smaller than the readings.
    fresh = summary.daily_summary(readings.join(days, ["station_id", "summary_date"], "left_semi")).checkpoint()
    stored = wh.daily_summary(months=months).select(*summary.DAILY_COLUMNS)
    touched = stored.join(days, ["station_id", "summary_date"], "left_semi")
    differing = fresh.exceptAll(touched).unionByName(touched.exceptAll(fresh))
    months = months_of(differing.select(month_key("summary_date").alias("month")))
    final = stored.join(days, ["station_id", "summary_date"], "left_anti").unionByName(fresh)
    wh.replace_months("daily_summary", final.where(month_key("summary_date").isin(months)), load_id, months)


def apply_revisions(spark: SparkSession, wh: Warehouse, rows: DataFrame, files: DataFrame, registry: DataFrame,
                    load_id: str | None = None, locale: config.Locale = config.Locale()) -> DataFrame:
    """Take over the newest values of export ``rows``; returns the summary of every station-day with a delivery.

    ``revised`` and ``added`` count the day's readings that changed or are new.  A file exported again counts
    for the station it names without the mark of the copy.  A stopped run is finished by running it
    again with its ``load_id``; the driver holds only the list of months.
    """
    load_id = load_id or new_load_id()
    rows, files = wh.without_withdrawn(rows), wh.without_withdrawn(files)
    done = wh.done_steps(load_id)
    if wh.planned_steps(load_id) is None:
        wh.plan_steps(load_id, STEPS)
    if "stations" not in done:
        wh.add_stations(stations.register_stations(station_candidates(files, registry, locale, ignore_copy_mark=True), wh.all_stations()), load_id)
        wh.mark_done(load_id, "stations")
    if "readings" not in done:
        # A stopped run starts this step again, because other loads may have added readings since; once its months are in place, it is done.
        if load_id not in wh.corrections():
            cleaned = cleaning.cleaned_readings(rows, files, registry, locale, ignore_copy_mark=True)
            deliveries = cleaned.join(dimension(files.select("source_file", "arrived_at")), "source_file").join(dimension(wh.station_keys()), "station_name")
            months = months_of(deliveries.select(month_key("ts").alias("month")))
            wh.write_changes(corrected_readings(deliveries, wh.readings(months=months)), load_id)
            changes = wh.changes(load_id)
            wh.write_batch(changes.where("source_file IS NOT NULL"), load_id)
            changed = months_of(changes.where("revised OR added"))
            wh.replace_months("readings", changes.where(F.col("month").isin(changed)), load_id, changed, in_order=True)
        wh.mark_done(load_id, "readings")
    days = (wh.changes(load_id).where("source_file IS NOT NULL").groupBy("station_id", F.to_date("ts").alias("summary_date"))
            .agg(F.count_if("revised").alias("revised"), F.count_if("added").alias("added")))
    months = months_of(wh.changes(load_id))
    if "daily_summary" not in done:
        rewrite_days(wh, days.select("station_id", "summary_date"), months, load_id)
        wh.mark_done(load_id, "daily_summary")
        wh.mark_done(load_id, "done")
    return (wh.daily_summary(months=months).join(days, ["station_id", "summary_date"])
            .join(wh.stations().select("station_id", "station_name"), "station_id")
            .select("station_name", *summary.DAILY_COLUMNS[1:], "revised", "added"))
