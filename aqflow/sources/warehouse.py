"""The warehouse: stations, readings and daily summaries kept as partitioned Parquet.

Layout under one root folder::

    stations/load_id=<id>/                 station dimension rows added by each load
    readings/load_id=<id>/month=<yyyy-MM>/ cleaned 15-minute readings
    daily_summary/load_id=<id>/month=<yyyy-MM>/
    batches/load_id=<id>/month=<yyyy-MM>/  each load's de-duplicated batch (its lineage cut)
    audit/load_id=<id>/                    per-file ingest audit of each load
    quarantine/load_id=<id>/               rejected export rows of each load
    insights/                              the latest insights record (JSON, replaced by each load)
    rewritten/<table>/load_id=<id>/month=<yyyy-MM>/  whole months that a correction put in place of stored ones
    replaced/<table>/<id>                  what each correction replaced (JSON)
    changes/load_id=<id>/month=<yyyy-MM>/  all readings of the months a correction touched, as it left them
    moves/load_id=<id>/month=<yyyy-MM>/    readings that changed station
    merges/load_id=<id>/                   where each station went when split ones were merged
    withdrawn/load_id=<id>/                export files taken back out, which later loads leave out
    taken/load_id=<id>/month=<yyyy-MM>/    readings that had come from those files
    station_aliases/load_id=<id>/          merged stations and the station that took over
    waiting/load_id=<id>/                  streamed rows whose file is not in the manifest yet
    released/load_id=<id>/                 files whose waiting rows a micro-batch took over
    load_log/load_id=<id>/<step>           marker file of each step a load has committed

Stations are only ever added.  Of the other tables every load writes only its own ``load_id`` partitions, with dynamic partition
overwrite, so re-running a stopped load replaces whatever part of its output
was written and never touches another load's rows.  Readers see the union of
all loads; queries over months prune on the ``month`` partition column.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow import config
from aqflow.functions.columns import month_key
from aqflow.functions.joins import dimension

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("source_site", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
READINGS_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in config.MEASURES]
    + [T.StructField("inserted_at", T.TimestampType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("summary_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("avg_pm25", "max_pm25", "avg_pm10", "avg_no2", "avg_so2", "avg_co", "avg_ozone")],
    T.StructField("aqi_category", T.StringType()),
    T.StructField("dominant_poll", T.StringType()),
    T.StructField("readings_count", T.LongType()),
])
INSIGHTS_SCHEMA = T.StructType([
    T.StructField("worst_month", T.StringType()), T.StructField("worst_month_pm25", T.DoubleType()),
    T.StructField("best_month", T.StringType()), T.StructField("best_month_pm25", T.DoubleType()),
    T.StructField("worst_hour", T.StringType()), T.StructField("worst_hour_pm25", T.DoubleType()),
    T.StructField("best_hour", T.StringType()), T.StructField("best_hour_pm25", T.DoubleType()),
    T.StructField("weekday_pm25", T.DoubleType()), T.StructField("weekend_pm25", T.DoubleType()),
    T.StructField("naaqs_exceed_days", T.LongType()), T.StructField("naaqs_exceed_pct", T.DoubleType()),
    T.StructField("calm_pm25", T.DoubleType()), T.StructField("windy_pm25", T.DoubleType()),
    T.StructField("wind_lift", T.DoubleType()),
])

# ``stored`` tells whether the key had been stored when the batch was written; NULL where that was not looked up.
BATCH_SCHEMA = T.StructType([f for f in READINGS_SCHEMA.fields if f.name != "inserted_at"]
                            + [T.StructField("source_file", T.StringType()), T.StructField("stored", T.BooleanType())])
CHANGES_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("source_file", T.StringType()),
                               T.StructField("revised", T.BooleanType()), T.StructField("added", T.BooleanType())])
MOVES_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("kept_id", T.LongType()), T.StructField("ids", T.ArrayType(T.LongType()))])
TAKEN_SCHEMA = T.StructType([*READINGS_SCHEMA.fields[:2], T.StructField("appended", T.BooleanType())])
WITHDRAWN_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])
ALIASES_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("station_name", T.StringType()), T.StructField("kept_id", T.LongType())])

SEED_LOAD = "seed"
# Start of the name of the marker file that lists a load's steps.
PLANNED = "steps="
# The column by which ``in_day_parts`` deals out rows.
PART = "_part"
# Rows of a part: so many at least before a table is cut further, and at most, if the times are spread.
PART_ROWS = (10_000, 500_000)


def _with_partition_cols(schema: T.StructType, monthly: bool) -> T.StructType:
    fields = list(schema.fields) + [T.StructField("load_id", T.StringType())]
    if monthly:
        fields.append(T.StructField("month", T.StringType()))
    return T.StructType(fields)


def clustered(df: DataFrame, time_col: str) -> DataFrame:
    """Range-partition by (month, station, time) before a partitioned write.

    Sampled range bounds split a month or station holding most of the rows over
    many tasks, while each task still writes only one or two month folders of
    sorted rows (few files, good min/max statistics for later range filters).
    Hash clustering would either put a whole month in one task or scatter every
    month over every task.  Rows equal in all three columns share a task, so grouping by
    these columns afterwards needs no other shuffle.
    """
    return (df.repartitionByRange("month", "station_id", time_col)
            .sortWithinPartitions("month", "station_id", time_col))


def in_day_parts(df: DataFrame, time_col: str, days: Sequence[Row]) -> DataFrame:
    """Deal ``df`` out like ``clustered``, by the known number of rows of each day instead of a sample.

    A sample takes a pass over all columns of ``df``, while ``days`` (``day`` since 1970, ``count``) can be
    counted on its times alone.  Each part holds a stretch of time and about as many rows as any other;
    the rows of a day on the border of two parts, or larger than one, are spread by station and
    time.  Rows of other days are left out.  Rows equal in station and time share a part, whose number is in the column ``PART``.
    """
    spark, total = df.sparkSession, sum(d["count"] for d in days)
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_ROWS[0]), -(-total // PART_ROWS[1]))
    starts, before = [], 0
    for d in sorted(days, key=lambda d: d["day"]):
        starts.append((d["day"], before * parts / total, d["count"] * parts / total))
        before += d["count"]
    start = F.broadcast(spark.createDataFrame(starts, "_day int, _start double, _share double"))
    within = F.pmod(F.hash("station_id", time_col), F.lit(1 << 20)) / F.lit(float(1 << 20))
    part = F.least(F.floor(F.col("_start") + within * F.col("_share")), F.lit(parts - 1)).cast("int")
    return (df.join(start, F.unix_date(F.to_date(time_col)) == F.col("_day")).withColumn(PART, part).drop("_day", "_start", "_share")
            .repartitionById(parts, PART).sortWithinPartitions("month", "station_id", time_col, PART))


class Warehouse:
    """Handle on one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = self._adopted_folder()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---- existence and raw reads -------------------------------------------------------

    def _hadoop(self, name: str):
        """A path under the root, and its file system."""
        p = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, table: str) -> bool:
        p, fs = self._hadoop(table)
        return fs.exists(p)

    def _read_text(self, path) -> str:
        """The first line of a small text file."""
        jvm = self.spark._jvm
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def _write_text(self, name: str, line: str) -> None:
        """Write a one-line file that appears whole or not at all."""
        target, fs = self._hadoop(name)
        draft, _ = self._hadoop(f"drafts/{uuid.uuid4().hex}")
        out = fs.create(draft, True)
        out.write(bytearray(line, "utf-8"))
        out.close()
        fs.mkdirs(target.getParent())
        fs.rename(draft, target)

    def _read(self, table: str, schema: T.StructType, monthly: bool) -> DataFrame:
        full = _with_partition_cols(schema, monthly)
        if not self._exists(table):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(table))

    def _write(self, df: DataFrame, table: str, monthly: bool) -> None:
        """Replace this load's partitions of ``table`` with ``df`` (other loads untouched)."""
        parts = ["load_id", "month"] if monthly else ["load_id"]
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(table)))

    # ---- tables --------------------------------------------------------------------------

    def _base_table(self, name: str, schema: T.StructType, time_col: str | None) -> DataFrame | None:
        """An adopted table as a pseudo-load ``seed`` (with ``month`` derived from ``time_col``)."""
        if not self.base:
            return None
        df = self.spark.read.parquet(f"{self.base}/{name}.parquet")
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn("load_id", F.lit(SEED_LOAD))
        return df.withColumn("month", month_key(time_col)) if time_col else df

    @staticmethod
    def _month_bounds(df: DataFrame, time_col: str, months: list[str], as_date: bool) -> DataFrame:
        """Restrict an unpartitioned table to ``months``: a range on ``time_col`` Parquet can skip by."""
        if not months:
            return df.where(F.lit(False))
        lo = dt.date.fromisoformat(min(months) + "-01")
        y, m = map(int, max(months).split("-"))
        hi = dt.date(y + (m == 12), m % 12 + 1, 1)
        if as_date:
            bounds = (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))
        else:
            start = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
            stop = F.lit(f"{hi.isoformat()} 00:00:00").cast("timestamp_ntz")
            bounds = (F.col(time_col) >= start) & (F.col(time_col) < stop)
        return df.where(bounds).where(F.col("month").isin(months))

    # ---- months replaced by corrections --------------------------------------------------

    def _replacements(self, table: str) -> list[dict]:
        """The committed corrections of ``table``: their load ids and the partitions they replaced."""
        folder, fs = self._hadoop(f"replaced/{table}")
        found = fs.listStatus(folder) if fs.exists(folder) else []
        return [json.loads(self._read_text(st.getPath())) for st in found if not st.getPath().getName().startswith("_")]

    @staticmethod
    def _without_replaced(df: DataFrame, part: str, corrections: list[dict]) -> DataFrame:
        gone: dict[str, set[str]] = {}
        for c in corrections:
            for load, months in c["replaced"].get(part, {}).items():
                gone.setdefault(load, set()).update(months)
        for load, months in sorted(gone.items()):
            df = df.where((F.col("load_id") != load) | ~F.col("month").isin(sorted(months)))
        return df

    def replace_months(self, table: str, df: DataFrame, load_id: str, months: list[str], in_order: bool = False) -> None:
        """Put ``df``, all rows of ``months`` in ``readings`` or ``daily_summary``, in place of what is stored for them.

        The new months are written in full before one small file makes them count, so a stop in
        between changes nothing for readers.  A correction counts once: repeating it does nothing.
        ``in_order`` tells that the parts of ``df`` are clustered by month, station and time already.
        """
        corrections = self._replacements(table)
        if not months or load_id in {c["load_id"] for c in corrections}:
            return
        schema, time_col = {"readings": (READINGS_SCHEMA, "ts"), "daily_summary": (DAILY_SCHEMA, "summary_date")}[table]
        part = f"rewritten/{table}"
        replaced: dict[str, dict[str, list[str]]] = {table: {}, part: {}}
        for name in (table, part):
            for month in months:
                pattern, fs = self._hadoop(f"{name}/load_id=*/month={month}")
                for st in fs.globStatus(pattern) or []:
                    load = st.getPath().getParent().getName()[len("load_id="):]
                    if name == table or load in {c["load_id"] for c in corrections}:
                        replaced[name].setdefault(load, []).append(month)
        if self.base:
            replaced[table][SEED_LOAD] = sorted(months)
        out = (df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
               .withColumn("load_id", F.lit(load_id)).withColumn("month", month_key(time_col)))
        self._write(out if in_order else clustered(out, time_col), part, True)
        self._write_text(f"replaced/{table}/{load_id}", json.dumps({"load_id": load_id, "replaced": replaced}))

    def corrections(self) -> list[str]:
        """Load ids of the corrections that replaced readings."""
        return sorted(c["load_id"] for c in self._replacements("readings"))

    def adopted(self, table: str, months: list[str]) -> DataFrame:
        """Rows of ``readings`` or ``daily_summary`` in ``months`` that were stored before the first load."""
        schema, time_col = {"readings": (READINGS_SCHEMA, "ts"), "daily_summary": (DAILY_SCHEMA, "summary_date")}[table]
        base = self._base_table({"readings": "stored_readings", "daily_summary": "stored_daily"}[table], schema, time_col)
        if base is None:
            return self.spark.createDataFrame([], _with_partition_cols(schema, True))
        return self._month_bounds(base, time_col, months, table == "daily_summary")

    def _table(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows that loads wrote to ``table``, with corrected months in place of those they replaced."""
        own, corrections = self._read(table, schema, True), self._replacements(table)
        if not corrections:
            return own
        part = f"rewritten/{table}"
        anew = self._read(part, schema, True).where(F.col("load_id").isin([c["load_id"] for c in corrections]))
        return self._without_replaced(own, table, corrections).unionByName(self._without_replaced(anew, part, corrections))

    def _union_base(self, own: DataFrame, name: str, schema: T.StructType, time_col: str | None,
                    exclude_load: str | None, months: list[str] | None, as_date: bool = False) -> DataFrame:
        if months is not None:
            own = own.where(F.col("month").isin(months)) if months else own.where(F.lit(False))
        if exclude_load:
            own = own.where(F.col("load_id") != F.lit(exclude_load))
        base = self._base_table(name, schema, time_col)
        if base is None or exclude_load == SEED_LOAD:
            return own
        if months is not None:
            base = self._month_bounds(base, time_col, months, as_date)
        if time_col:
            table = "daily_summary" if as_date else "readings"
            base = self._without_replaced(base, table, self._replacements(table))
        return own.unionByName(base)

    def all_stations(self, exclude_load: str | None = None) -> DataFrame:
        """Every station ever registered, merged ones included."""
        own = self._read("stations", STATIONS_SCHEMA, False)
        return self._union_base(own, "stored_stations", STATIONS_SCHEMA, None, exclude_load, None)

    def stations(self, exclude_load: str | None = None) -> DataFrame:
        known = self.all_stations(exclude_load)
        return known.join(self.station_aliases(), "station_id", "left_anti") if self._exists("station_aliases") else known

    def station_aliases(self) -> DataFrame:
        """``station_id, station_name, kept_id`` of merged stations."""
        return (self._read("station_aliases", ALIASES_SCHEMA, False).groupBy("station_id")
                .agg(F.min("station_name").alias("station_name"), F.min("kept_id").alias("kept_id")))

    def station_keys(self) -> DataFrame:
        """``station_name, station_id`` under which readings of each name are stored; a merged name has the kept id."""
        merged = self.station_aliases().select("station_id", "kept_id")
        return self.all_stations().join(merged, "station_id", "left").select("station_name", F.coalesce("kept_id", "station_id").alias("station_id"))

    def merge_stations(self, merged: DataFrame, load_id: str) -> None:
        """Let the stations of ``merged(station_id, station_name, kept_id)`` live on under the kept ids."""
        onward = merged.select(F.col("station_id").alias("kept_id"), F.col("kept_id").alias("next"))
        earlier = self.station_aliases().join(onward, "kept_id").select("station_id", "station_name", F.col("next").alias("kept_id"))
        self.write_table(merged.select("station_id", "station_name", "kept_id").unionByName(earlier).coalesce(1), "station_aliases", load_id)

    def readings(self, exclude_load: str | None = None, months: list[str] | None = None) -> DataFrame:
        own = self._table("readings", READINGS_SCHEMA)
        return self._union_base(own, "stored_readings", READINGS_SCHEMA, "ts", exclude_load, months)

    def daily_summary(self, exclude_load: str | None = None, months: list[str] | None = None) -> DataFrame:
        own = self._table("daily_summary", DAILY_SCHEMA)
        return self._union_base(own, "stored_daily", DAILY_SCHEMA, "summary_date", exclude_load, months,
                                as_date=True)

    # The stored tables of all loads, under the names they have in a folder of tables.

    @property
    def stored_stations(self) -> DataFrame:
        return self.stations().drop("load_id")

    @property
    def stored_readings(self) -> DataFrame:
        return self.readings().drop("load_id")

    @property
    def stored_daily(self) -> DataFrame:
        return self.daily_summary().drop("load_id", "month")

    def load_rows(self, table: str, load_id: str) -> DataFrame:
        """The rows ``load_id`` wrote to ``table`` (``seed``: the adopted table)."""
        reader = {"stations": self.stations, "readings": self.readings, "daily_summary": self.daily_summary}[table]
        return reader().where(F.col("load_id") == F.lit(load_id))

    def add_stations(self, df: DataFrame, load_id: str) -> None:
        """Append new stations.  Rows once written stay, because readings may carry their ids already.

        One file holds them all, so a stop leaves either all of them or none.
        """
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in STATIONS_SCHEMA.fields])
        (out.withColumn("load_id", F.lit(load_id)).coalesce(1)
         .write.mode("append").partitionBy("load_id").parquet(self.path("stations")))

    def write_readings(self, df: DataFrame, load_id: str) -> None:
        """Append readings; ``df`` is clustered by month, station and time."""
        cols = [F.col(f.name).cast(f.dataType) for f in READINGS_SCHEMA.fields if f.name != "inserted_at"]
        out = (df.select(*cols)
               .withColumn("inserted_at", F.current_timestamp())
               .withColumn("load_id", F.lit(load_id))
               .withColumn("month", month_key("ts")))
        self._write(out, "readings", True)

    def write_daily(self, df: DataFrame, load_id: str) -> None:
        out = (df.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_SCHEMA.fields])
               .withColumn("load_id", F.lit(load_id))
               .withColumn("month", month_key("summary_date")))
        self._write(clustered(out, "summary_date"), "daily_summary", True)

    def write_batch(self, df: DataFrame, load_id: str) -> None:
        """Keep a de-duplicated batch; ``df`` is clustered and has its ``month``, and ``stored`` if that is known."""
        if "stored" not in df.columns:
            df = df.withColumn("stored", F.lit(None).cast("boolean"))
        out = df.select(*[f.name for f in BATCH_SCHEMA.fields], F.lit(load_id).alias("load_id"), "month")
        self._write(out, "batches", True)

    def batches(self) -> DataFrame:
        """The de-duplicated batches of all loads and corrections, with the file of each reading."""
        return self._read("batches", BATCH_SCHEMA, True)

    def batch(self, load_id: str) -> DataFrame:
        return self.batches().where(F.col("load_id") == F.lit(load_id)).drop("load_id")

    def write_changes(self, df: DataFrame, load_id: str) -> None:
        """Keep the readings of all months that a correction touches; ``df`` is clustered and has their ``month``."""
        self._write(df.select(*[f.name for f in CHANGES_SCHEMA.fields], F.lit(load_id).alias("load_id"), "month"), "changes", True)

    def changes(self, load_id: str) -> DataFrame:
        return self._read("changes", CHANGES_SCHEMA, True).where(F.col("load_id") == load_id).drop("load_id")

    def write_moves(self, df: DataFrame, load_id: str) -> None:
        """Keep the readings of merged stations, one per kept id and time, with the ids that had one."""
        self._write(clustered(df.withColumn("load_id", F.lit(load_id)), "ts"), "moves", True)

    def moves(self, load_id: str) -> DataFrame:
        return self._read("moves", MOVES_SCHEMA, True).where(F.col("load_id") == load_id).drop("load_id")

    def write_taken(self, df: DataFrame, load_id: str) -> None:
        """Keep the readings that had come from withdrawn files; ``month`` is among the columns of ``df``."""
        self._write(clustered(df.withColumn("load_id", F.lit(load_id)), "ts"), "taken", True)

    def taken(self, load_id: str) -> DataFrame:
        return self._read("taken", TAKEN_SCHEMA, True).where(F.col("load_id") == load_id).drop("load_id")

    def withdrawn_files(self) -> DataFrame:
        """``source_file, load_id`` of export files taken back out."""
        return self.read_table("withdrawn", schema=WITHDRAWN_SCHEMA)

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """``df`` without the rows of export files taken back out."""
        if not self._exists("withdrawn"):
            return df
        return df.join(dimension(self.withdrawn_files().select("source_file").distinct()), "source_file", "left_anti")

    def write_table(self, df: DataFrame, table: str, load_id: str) -> None:
        self._write(df.withColumn("load_id", F.lit(load_id)), table, False)

    def read_table(self, table: str, load_id: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        if schema is not None and not self._exists(table):
            return self.spark.createDataFrame([], _with_partition_cols(schema, False))
        reader = self.spark.read.schema(_with_partition_cols(schema, False)) if schema is not None else self.spark.read
        df = reader.parquet(self.path(table))
        return df.where(F.col("load_id") == F.lit(load_id)) if load_id else df

    # ---- insights record -----------------------------------------------------------------

    def write_insights(self, record: DataFrame) -> None:
        """Replace the stored insights record with ``record`` (one row, JSON)."""
        record.select(*[F.col(f.name).cast(f.dataType) for f in INSIGHTS_SCHEMA.fields]) \
            .coalesce(1).write.mode("overwrite").json(self.path("insights"))

    def insights(self) -> DataFrame:
        """The stored insights record; no row when none was written yet."""
        if not self._exists("insights"):
            return self.spark.createDataFrame([], INSIGHTS_SCHEMA)
        return self.spark.read.schema(INSIGHTS_SCHEMA).json(self.path("insights"))

    # ---- load log ------------------------------------------------------------------------

    def _fs_path(self, *parts: str):
        return self._hadoop("/".join(["load_log", *parts]))

    def done_steps(self, load_id: str) -> set[str]:
        """Steps ``load_id`` has committed: one marker file per step under ``load_log/<load_id>/``."""
        folder, fs = self._fs_path(f"load_id={load_id}")
        if not fs.exists(folder):
            return set()
        names = {st.getPath().getName() for st in fs.listStatus(folder)}
        return {n for n in names if not n.startswith(PLANNED)}

    def plan_steps(self, load_id: str, steps: Sequence[str]) -> None:
        """Record which steps ``load_id`` consists of; a load that stops is finished with these."""
        self.mark_done(load_id, PLANNED + ",".join(steps))

    def planned_steps(self, load_id: str) -> list[str] | None:
        """The steps recorded for ``load_id``, None for a load that recorded none."""
        folder, fs = self._fs_path(f"load_id={load_id}")
        names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
        return next((n[len(PLANNED):].split(",") for n in names if n.startswith(PLANNED)), None)

    def mark_done(self, load_id: str, step: str) -> None:
        """Commit ``step`` of ``load_id``: create its marker file (after the step's output is written)."""
        marker, fs = self._fs_path(f"load_id={load_id}", step)
        fs.create(marker, True).close()

    def loads(self) -> DataFrame:
        """``load_id, steps, finished``: every load in the log, with whether it completed."""
        folder, fs = self._fs_path()
        rows = []
        if fs.exists(folder):
            for st in fs.listStatus(folder):
                name = st.getPath().getName()
                if name.startswith("load_id="):
                    steps = sorted(self.done_steps(name[len("load_id="):]))
                    rows.append((name[len("load_id="):], steps, "done" in steps or SEED_LOAD in steps))
        return self.spark.createDataFrame(rows, "load_id string, steps array<string>, finished boolean")

    def init(self) -> None:
        """Create the station, reading and daily-summary tables if absent (empty, typed)."""
        for table, schema, monthly in (("stations", STATIONS_SCHEMA, False), ("readings", READINGS_SCHEMA, True),
                                       ("daily_summary", DAILY_SCHEMA, True)):
            if not self._exists(table):
                empty = self.spark.createDataFrame([], _with_partition_cols(schema, monthly))
                self._write(empty, table, monthly)

    # ---- SQL access ----------------------------------------------------------------------

    def register_views(self, prefix: str = "") -> list[str]:
        """Temporary views ``stations``, ``measurements`` and ``daily_summary`` over all loads,
        for ad hoc ``spark.sql``; month filters on ``measurements`` prune partitions."""
        views = {f"{prefix}stations": self.stations(), f"{prefix}measurements": self.readings(),
                 f"{prefix}daily_summary": self.daily_summary()}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    # ---- adopting tables of earlier loads ----------------------------------------------

    def _adopted_folder(self) -> str | None:
        marker, fs = self._fs_path("_adopted")
        if not fs.exists(marker):
            return None
        return self._read_text(marker)

    def adopt(self, folder: str) -> None:
        """Take the tables of earlier loads in ``folder`` (``stored_stations``, ``stored_readings``,
        ``stored_daily``) as this warehouse's first load, in place and without copying them.

        They are read as the pseudo-load ``seed``; loads never write to them.
        """
        if self.base:
            if self.base != folder.rstrip("/"):
                raise ValueError(f"warehouse already adopted {self.base}")
            return
        marker, fs = self._fs_path("_adopted")
        out = fs.create(marker, True)
        out.write(bytearray(folder.rstrip("/"), "utf-8"))
        out.close()
        self.mark_done(SEED_LOAD, SEED_LOAD)
        self.base = folder.rstrip("/")
