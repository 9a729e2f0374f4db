"""One load run: landed export rows into the warehouse, exactly once, restartable.

Steps, each committed to the load log when its output is written:

``stations``       register station names first seen in this batch
``batch``          clean rows, attach station ids, keep the first row per (station_id, ts)
``readings``       append batch rows whose key is not stored yet (stored values win)
``daily_summary``  append summaries of the batch's station-days not stored yet
``insights``       replace the insights record with that of the batch
``audit``          per-file ingest audit
``quarantine``     export rows no load accepts, with the reason

Each step overwrites only this load's partitions and reads other loads'
rows only, so running a load again with the same ``load_id`` after it
stopped skips committed steps and redoes the rest with identical results.
A new load over the same input appends nothing, because every key it
would add is already stored.

Scale: the batch is written once (cutting the lineage of the clean and
de-duplicate stage) and read by the later steps.  Its rows are shuffled
once, together with the stored keys of the months it touches, so that new
readings are written from it as they lie.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import month_key
from aqflow.functions.joins import dimension
from aqflow.operators import cleaning, insights, stations, summary
from aqflow.sources.tables import spread
from aqflow.sources.warehouse import PART, Warehouse, clustered, in_day_parts

STEPS: tuple[str, ...] = ("stations", "batch", "readings", "daily_summary", "insights", "audit", "quarantine")
DONE = "done"
# Marks the loads of a stream, which its own checkpoint recovers.
STREAMED = "streamed"


@dataclass
class LoadResult:
    load_id: str
    steps_run: list[str]
    warehouse: Warehouse

    def appended_readings(self) -> DataFrame:
        """Readings this load appended: ``station_id, ts`` and the 18 measures."""
        return self.warehouse.load_rows("readings", self.load_id).select(*cleaning.READING_COLUMNS)

    def appended_daily(self) -> DataFrame:
        return self.warehouse.load_rows("daily_summary", self.load_id).select(*summary.DAILY_COLUMNS)

    def added_stations(self) -> DataFrame:
        return self.warehouse.load_rows("stations", self.load_id).drop("load_id")

    def files(self, files: DataFrame, registry: DataFrame, locale: config.Locale = config.Locale()) -> DataFrame:
        """Per file of the load: its station, the rows kept, and how many of them were inserted or skipped.

        A reading counts for the file whose copy of it the load kept.  A file that was not accepted has no station.
        """
        named = station_candidates(files, registry, locale).select("source_file", "station_name")
        inserted = (self.warehouse.batch(self.load_id).join(self.appended_readings(), ["station_id", "ts"], "left_semi")
                    .groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted")))
        audit = self.warehouse.read_table("audit", self.load_id).select("source_file", "rows_kept")
        done = F.coalesce("inserted", F.lit(0))
        return (audit.join(named, "source_file", "left").join(self.warehouse.station_keys(), "station_name", "left")
                .join(inserted, "source_file", "left")
                .select("source_file", "station_id", "station_name", "rows_kept", done.alias("inserted"), (F.col("rows_kept") - done).alias("skipped")))

    def counts(self) -> DataFrame:
        """One row: readings and station-days inserted by this load and skipped as already stored."""
        batch = self.warehouse.batch(self.load_id)
        n = lambda df: df.agg(F.count(F.lit(1))).scalar()
        in_batch, inserted = n(batch), n(self.appended_readings())
        days = n(batch.select("station_id", F.to_date("ts")).distinct())
        days_inserted = n(self.appended_daily())
        return self.warehouse.spark.range(1).select(
            inserted.alias("readings_inserted"), (in_batch - inserted).alias("readings_skipped"),
            days_inserted.alias("days_inserted"), (days - days_inserted).alias("days_skipped"))


def new_load_id() -> str:
    """A unique, time-ordered load id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def first_reading_per_key(readings: DataFrame, order_cols: tuple[str, ...] = ("source_file", "row_no")) -> DataFrame:
    """One row per (month, station_id, ts): the one with the smallest ``order_cols``.

    ``readings`` are clustered by these columns, so the rows come out in the order in which they are stored
    and are shuffled once.  ``min`` over a struct led by the order columns keeps one row at a
    time, however often a key is repeated.  Rows marked as ``stored`` only tell that their key is stored.
    """
    stored = F.col("stored") if "stored" in readings.columns else F.lit(None).cast("boolean")
    row = F.struct(*[F.col(c) for c in order_cols], *[F.col(m) for m in config.MEASURES])
    first = (readings.groupBy("month", "station_id", "ts", *[c for c in readings.columns if c == PART])
             .agg(F.min(F.when(stored, None).otherwise(row)).alias("_r"), F.bool_or(stored).alias("stored")))
    return (first.where(F.col("_r").isNotNull())
            .select("month", "station_id", "ts", *[F.col(f"_r.{m}").alias(m) for m in config.MEASURES], F.col("_r.source_file").alias("source_file"), "stored"))


def not_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch``, one per key, whose key ``stored`` lacks, clustered for writing.

    Both sides go through one shuffle; a join would need another to bring its result in order.
    """
    key = ["month", "station_id", "ts"]
    new = batch.select(*key, F.struct(*config.MEASURES).alias("_new"), F.lit(False).alias("_stored"))
    both = clustered(new.unionByName(stored.select(*key, F.lit(True).alias("_stored")), allowMissingColumns=True), "ts")
    found = both.groupBy(*key).agg(F.max("_new").alias("_new"), F.bool_or("_stored").alias("_stored"))
    return found.where(~F.col("_stored")).select(*key, "_new.*")


def station_candidates(files: DataFrame, registry: DataFrame, locale: config.Locale = config.Locale(),
                       ignore_copy_mark: bool = False) -> DataFrame:
    """Station naming of every accepted file of the batch (header-only files included)."""
    info = cleaning.file_table(files, registry, locale, ignore_copy_mark)
    return info.where(F.col("accepted")).select("source_file", "site_token", "station_name", "city", "state")


def months_of(batch: DataFrame) -> list[str]:
    """The values of ``month``: as many as the calendar has in the span of the rows, however many these are."""
    return sorted(r["month"] for r in batch.select("month").distinct().collect())


def run_load(spark: SparkSession, warehouse: Warehouse, rows: DataFrame, files: DataFrame, registry: DataFrame,
             load_id: str | None = None, steps: tuple[str, ...] = STEPS,
             locale: config.Locale = config.Locale(),
             order_cols: tuple[str, ...] = ("source_file", "row_no")) -> LoadResult:
    """Run (or resume) the load ``load_id`` of export ``rows`` described by ``files``.

    ``steps`` limits the run to a subset, in order; steps already committed for
    this load are skipped.  The first run of a load records its steps, unless
    ``Warehouse.plan_steps`` has done so; it is finished when those are committed.  ``order_cols`` decides which copy of a repeated
    (station_id, ts) the batch keeps; ``arrived_at`` may be among them.  Files that were withdrawn are left out.
    """
    load_id = load_id or new_load_id()
    wh = warehouse
    rows, files = wh.without_withdrawn(rows), wh.without_withdrawn(files)
    done = wh.done_steps(load_id)
    planned = wh.planned_steps(load_id)
    if planned is None:
        planned = list(steps)
        wh.plan_steps(load_id, planned)
    ran: list[str] = []

    def step(name: str) -> bool:
        return name in steps and name not in done

    if step("stations"):
        candidates, first = station_candidates(files, registry, locale), ("source_file",)
        if "arrived_at" in order_cols:
            candidates, first = candidates.join(files.select("source_file", "arrived_at"), "source_file"), ("arrived_at", "source_file")
        # This load's own stations count as stored: if it stopped after writing them, they keep their ids.
        wh.add_stations(stations.register_stations(candidates, wh.all_stations(), first), load_id)
        wh.mark_done(load_id, "stations")
        ran.append("stations")

    if step("batch"):
        timed = cleaning.timed_rows(rows, files, registry, locale)
        if "arrived_at" in order_cols:
            timed = timed.join(dimension(files.select("source_file", "arrived_at")), "source_file", "inner")
        timed = timed.join(dimension(wh.station_keys()), "station_name", "inner").withColumn("month", month_key("ts"))
        days = (timed.groupBy(F.unix_date(F.to_date("ts")).alias("day")).count()
                .withColumn("month", month_key(F.date_from_unix_date("day"))).collect())
        months = sorted({d["month"] for d in days})
        if step("readings"):
            # Stored keys take part in the shuffle of the batch, so that its new readings need no other.
            stored = wh.readings(exclude_load=load_id, months=months).select("month", "station_id", "ts", F.lit(True).alias("stored"))
            timed = timed.withColumn("stored", F.lit(False)).unionByName(stored, allowMissingColumns=True)
        parts = in_day_parts(timed, "ts", days) if days else timed
        wh.write_batch(first_reading_per_key(cleaning.with_measures(parts), order_cols), load_id)
        wh.mark_done(load_id, "batch")
        ran.append("batch")

    if any(step(s) for s in ("readings", "daily_summary", "insights")):
        batch = wh.batch(load_id)
        if "batch" not in ran:
            months = months_of(batch)
        if step("readings"):
            # Other loads may have stored keys since a batch was written by an earlier run.
            new = (batch.where(~F.col("stored")).sortWithinPartitions("month", "station_id", "ts") if "batch" in ran
                   else not_stored(batch, wh.readings(exclude_load=load_id, months=months)))
            wh.write_readings(new, load_id)
            wh.mark_done(load_id, "readings")
            ran.append("readings")
        if step("daily_summary"):
            daily = summary.daily_summary(batch)
            stored = wh.daily_summary(exclude_load=load_id, months=months)
            wh.write_daily(summary.new_station_days(daily, stored), load_id)
            wh.mark_done(load_id, "daily_summary")
            ran.append("daily_summary")
        if step("insights"):
            wh.write_insights(insights.insights(batch))
            wh.mark_done(load_id, "insights")
            ran.append("insights")

    if step("audit"):
        wh.write_table(cleaning.ingest_audit(rows, files), "audit", load_id)
        wh.mark_done(load_id, "audit")
        ran.append("audit")
    if step("quarantine"):
        wh.write_table(cleaning.rejected_export_rows(rows, files), "quarantine", load_id)
        wh.mark_done(load_id, "quarantine")
        ran.append("quarantine")

    if set(planned) <= done | set(ran) and DONE not in done:
        wh.mark_done(load_id, DONE)
    return LoadResult(load_id, ran, wh)


def unfinished_loads(warehouse: Warehouse) -> list[str]:
    """Loads that committed some steps but not all, oldest first (one row per load).

    Micro-batches of a stream are left out: the stream finishes them when it starts again.
    """
    rows = (warehouse.loads().where(~F.col("finished") & ~F.array_contains("steps", STREAMED))
            .select("load_id").collect())
    return sorted(r["load_id"] for r in rows)


def resume_load(spark: SparkSession, warehouse: Warehouse, load_id: str, rows: DataFrame, files: DataFrame,
                registry: DataFrame, locale: config.Locale = config.Locale()) -> LoadResult:
    """Finish a load that stopped: its committed steps are kept, the rest are redone."""
    steps = tuple(warehouse.planned_steps(load_id) or STEPS)
    return run_load(spark, warehouse, rows, files, registry, load_id=load_id, steps=steps, locale=locale)


def load_folder(spark: SparkSession, folder: str, warehouse: Warehouse, registry: DataFrame,
                load_id: str | None = None, locale: config.Locale = config.Locale()) -> LoadResult:
    """One load straight from a folder (or one file) of raw Parquet, CSV or XLSX exports.

    The parsed files are first written as this load's landed tables
    (``landed_rows``, ``landed_files``), so the later steps read Parquet instead
    of parsing every file again, and a resumed load reuses them.
    """
    from aqflow.sources.exports import FILES_SCHEMA, ROWS_SCHEMA, scan_exports
    load_id = load_id or new_load_id()
    if "landed" not in warehouse.done_steps(load_id):
        rows, files = scan_exports(spark, folder)
        warehouse.write_table(rows, "landed_rows", load_id)
        warehouse.write_table(files, "landed_files", load_id)
        warehouse.mark_done(load_id, "landed")
    rows = spread(warehouse.read_table("landed_rows", load_id, ROWS_SCHEMA).drop("load_id"))
    files = warehouse.read_table("landed_files", load_id, FILES_SCHEMA).drop("load_id")
    return run_load(spark, warehouse, rows, files, registry, load_id=load_id, locale=locale)


def run_totals(audit: DataFrame) -> DataFrame:
    """One row of run totals from a per-file audit: files, accepted files, rows read, dropped and kept."""
    return audit.agg(F.count(F.lit(1)).alias("files"), F.count_if("accepted").alias("accepted_files"),
                     F.sum("rows_read").cast("long").alias("rows_read"),
                     F.sum("rows_bad_ts").cast("long").alias("rows_bad_ts"),
                     F.sum("rows_kept").cast("long").alias("rows_kept"))
