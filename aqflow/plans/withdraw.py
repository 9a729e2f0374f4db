"""Takes faulty export files back out of a warehouse.

Readings that came from a withdrawn file are restored from the exports that remain, or removed, and the
summaries of their days follow.  The files are remembered, and later loads leave them out.  Stations stay,
and so does everything that was stored before the first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import month_key
from aqflow.functions.joins import dimension
from aqflow.operators import cleaning, summary
from aqflow.operators.stations import COPY_MARK, file_stem
from aqflow.plans.load import first_reading_per_key, months_of, new_load_id
from aqflow.sources.warehouse import Warehouse, clustered

STEPS = ("files", "taken", "batch", "readings", "daily_summary")
_KEY = ["station_id", "ts", "month"]
_DAY = ["station_id", "summary_date"]


def exported_again(files: DataFrame) -> DataFrame:
    """Files whose name ends in the mark of a copy, such as `` (1)``."""
    return files.where(file_stem(F.col("source_file")).rlike(COPY_MARK))


def _taken(wh: Warehouse, load_id: str) -> DataFrame:
    """Readings whose loaded value came from a file that ``load_id`` withdraws; ``appended`` unless stored before the first load."""
    files = wh.withdrawn_files()
    new, earlier = (dimension(files.where(c).select("source_file").distinct()) for c in (F.col("load_id") == load_id, F.col("load_id") != load_id))
    loaded = wh.batches().where(F.col("load_id") != load_id)
    months = months_of(loaded.join(new, "source_file", "left_semi"))
    # The first load of a reading counts, unless a correction has put another value in its place.
    corrected = F.col("load_id").isin(wh.corrections())
    origin = (loaded.where(F.col("month").isin(months)).join(earlier, "source_file", "left_anti").groupBy(*_KEY)
              .agg(F.coalesce(F.max_by("source_file", F.when(corrected, F.col("load_id"))),
                              F.min_by("source_file", F.when(~corrected, F.col("load_id")))).alias("source_file")))
    stored = wh.adopted("readings", months).select(*_KEY, F.lit(True).alias("stored"))
    return origin.join(new, "source_file", "left_semi").join(stored, _KEY, "left").select(*_KEY, F.col("stored").isNull().alias("appended"))


def withdraw_exports(spark: SparkSession, wh: Warehouse, rows: DataFrame, files: DataFrame, registry: DataFrame,
                     withdrawn: DataFrame | None = None, load_id: str | None = None, locale: config.Locale = config.Locale()) -> DataFrame:
    """Withdraw the files named in ``withdrawn(source_file)``, by default all that were exported again.

    ``rows`` and ``files`` are the exports to restore readings from; of several for one reading the one that a load
    picks counts.  Returns each reading that came from a withdrawn file, with ``action`` (``restored`` or
    ``removed``) and its measures now.  Files withdrawn before are passed over, so a second run returns
    nothing.  A stopped run is finished by running it again with its ``load_id``.
    """
    load_id = load_id or new_load_id()
    if wh.planned_steps(load_id) is None:
        wh.plan_steps(load_id, STEPS)
    done = wh.done_steps(load_id)
    if "files" not in done:
        known = dimension(wh.withdrawn_files().where(F.col("load_id") != load_id).select("source_file").distinct())
        chosen = exported_again(files) if withdrawn is None else withdrawn
        wh.write_table(chosen.select("source_file").distinct().join(known, "source_file", "left_anti"), "withdrawn", load_id)
        wh.mark_done(load_id, "files")
    if "taken" not in done:
        wh.write_taken(_taken(wh, load_id), load_id)
        wh.mark_done(load_id, "taken")
    taken = wh.taken(load_id)
    days = taken.select("station_id", F.to_date("ts").alias("summary_date")).distinct()
    if "batch" not in done:
        cleaned = cleaning.cleaned_readings(wh.without_withdrawn(rows), wh.without_withdrawn(files), registry, locale)
        # Whole days, because a load summarises all that its files say of a day.
        own = cleaned.join(dimension(wh.station_keys()), "station_name").withColumn("summary_date", F.to_date("ts")).join(days, _DAY, "left_semi")
        wh.write_batch(first_reading_per_key(clustered(own.withColumn("month", month_key("ts")), "ts")), load_id)
        wh.mark_done(load_id, "batch")
    batch = wh.batch(load_id)
    gone = taken.where("appended")
    if "readings" not in done:
        months = months_of(gone)
        others = wh.readings(months=months).join(gone, _KEY, "left_anti")
        restored = batch.join(gone, _KEY, "left_semi").withColumn("inserted_at", F.current_timestamp())
        wh.replace_months("readings", others.unionByName(restored, allowMissingColumns=True), load_id, months)
        wh.mark_done(load_id, "readings")
    if "daily_summary" not in done:
        months = months_of(taken)
        days = days.join(wh.adopted("daily_summary", months), _DAY, "left_anti")
        months = months_of(days.select(month_key("summary_date").alias("month")))
        others = wh.daily_summary(months=months).select(*summary.DAILY_COLUMNS).join(days, _DAY, "left_anti")
        wh.replace_months("daily_summary", others.unionByName(summary.daily_summary(batch).join(days, _DAY, "left_semi")), load_id, months)
        wh.mark_done(load_id, "daily_summary")
        wh.mark_done(load_id, "done")
    action = F.when(F.col("source_file").isNotNull(), "restored").otherwise("removed")
    return gone.join(batch, _KEY, "left").select("station_id", "ts", action.alias("action"), *config.MEASURES)
