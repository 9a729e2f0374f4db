"""First stage of every load: from raw export rows to typed, range-checked readings.

Raw rows arrive as text exactly as exported (``export_rows``), with one row per
landed file describing its header row (``export_files``).  The functions here
decide which files are loadable, parse the reading time and the measures,
clamp measures to their physical ranges, and account for every row that does
not make it (per-file audit, quarantine, duplicate report).

All per-file facts are computed once on the small file table and joined to the
large row table, so each row is touched by one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow import config
from aqflow.functions.columns import clamp, is_number, parse_number, parse_reading_time, round_half_even
from aqflow.functions.joins import dimension
from aqflow.operators.stations import station_from_file_name

READING_COLUMNS: tuple[str, ...] = ("station_id", "ts") + config.MEASURES


def headers_accepted(headers: Column,
                     required: tuple[str, ...] = config.REQUIRED_MEASURES) -> Column:
    """True when a file's header row holds ``Timestamp`` and every required measure header exactly."""
    need = [config.TIMESTAMP_HEADER] + [config.HEADER_OF[m] for m in required]
    cond = None
    for h in need:
        has = F.array_contains(headers, F.lit(h))
        cond = has if cond is None else cond & has
    return F.coalesce(cond, F.lit(False))


def file_table(files: DataFrame, registry: DataFrame,
               locale: config.Locale = config.Locale(), ignore_copy_mark: bool = False) -> DataFrame:
    """Per landed file: station naming, acceptance and which measure headers are present."""
    names = station_from_file_name(files.select("source_file", "headers"), registry, locale, keep=("headers",),
                                   ignore_copy_mark=ignore_copy_mark)
    present = [F.array_contains(F.col("headers"), F.lit(config.HEADER_OF[m])).alias(f"_has_{m}")
               for m in config.MEASURES]
    return names.select("source_file", "site_token", "station_name", "city", "state", "registered",
                        headers_accepted(F.col("headers")).alias("accepted"), *present)


def timed_rows(rows: DataFrame, files: DataFrame, registry: DataFrame,
               locale: config.Locale = config.Locale(), ignore_copy_mark: bool = False) -> DataFrame:
    """Rows of accepted files that have a valid time, tagged with site and station name; measures are still text.

    The text of a measure is NULL where the file lacks its exact header.
    """
    info = file_table(files, registry, locale, ignore_copy_mark).where(F.col("accepted"))
    joined = rows.join(dimension(info), "source_file", "inner")
    texts = [F.when(F.col(f"_has_{m}"), F.col(f"{m}_text")).alias(f"{m}_text") for m in config.MEASURES]
    return (joined.select("source_file", "row_no", "site_token", "station_name", parse_reading_time(F.col("ts_text")).alias("ts"), *texts)
            .where(F.col("ts").isNotNull()))


def with_measures(timed: DataFrame, clamp_ranges: dict[str, tuple[float, float]] = config.CLAMP_RANGES) -> DataFrame:
    """``timed`` with the text of each measure parsed and clamped."""
    others = [c for c in timed.columns if c not in {f"{m}_text" for m in config.MEASURES}]
    parsed = timed.select(*others, *[parse_number(F.col(f"{m}_text")).alias(m) for m in config.MEASURES])
    # Clamping in a second projection reuses each parsed value instead of parsing it again per comparison.
    return parsed.select(*others, *[clamp(F.col(m), *clamp_ranges[m]).alias(m) if m in clamp_ranges else F.col(m) for m in config.MEASURES])


def cleaned_readings(rows: DataFrame, files: DataFrame, registry: DataFrame,
                     locale: config.Locale = config.Locale(),
                     clamp_ranges: dict[str, tuple[float, float]] = config.CLAMP_RANGES,
                     ignore_copy_mark: bool = False) -> DataFrame:
    """Typed, clamped readings of accepted files, tagged with site and station name.

    Rows of files without the required headers, and rows whose time text is not
    one of the accepted layouts or is not a real date-time, are left out.  A
    measure is its text parsed as a plain decimal number; anything else is NULL,
    as is a measure whose exact header the file lacks.  Repeated rows stay.
    """
    return with_measures(timed_rows(rows, files, registry, locale, ignore_copy_mark), clamp_ranges)


def _row_flags(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Export rows with their file's acceptance and whether the time text parses."""
    acc = files.select("source_file", headers_accepted(F.col("headers")).alias("accepted"))
    return (rows.join(dimension(acc), "source_file", "left")
            .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
            .withColumn("ts_ok", parse_reading_time(F.col("ts_text")).isNotNull()))


def rejected_export_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Quarantine: every export row no load accepts, with the reason and its raw time text."""
    flagged = _row_flags(rows.select("source_file", "row_no", "ts_text"), files)
    reason = F.when(~F.col("accepted"), F.lit("unsupported_headers")).otherwise(F.lit("bad_timestamp"))
    return (flagged.where(~F.col("accepted") | ~F.col("ts_ok"))
            .select("source_file", "row_no", F.col("ts_text").alias("raw_timestamp"), reason.alias("reason")))


def ingest_audit(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: rows read, rows dropped for bad time text, rows kept and PM2.5 availability.

    Counts are aggregated map-side per file, so a file holding most of the rows
    costs no more than any other.
    """
    counts = (rows.select("source_file", "ts_text", "pm25_text")
              .withColumn("_ts_ok", parse_reading_time(F.col("ts_text")).isNotNull())
              .groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("_read"),
                   F.count_if(~F.col("_ts_ok")).alias("_bad"),
                   F.count_if(F.col("_ts_ok") & is_number(F.col("pm25_text"))).alias("_pm25")))
    acc = files.select("source_file", headers_accepted(F.col("headers")).alias("accepted"))
    joined = acc.join(counts, "source_file", "left")
    read = F.coalesce(F.col("_read"), F.lit(0)).cast("long")
    bad = F.when(F.col("accepted"), F.coalesce(F.col("_bad"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    kept = F.when(F.col("accepted"), read - bad).otherwise(F.lit(0)).cast("long")
    pm25 = F.when(F.col("accepted"), F.coalesce(F.col("_pm25"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    pct = round_half_even(F.try_divide(pm25.cast("double") * F.lit(100.0), kept.cast("double")), 1)
    return joined.select("source_file", "accepted", read.alias("rows_read"), bad.alias("rows_bad_ts"),
                         kept.alias("rows_kept"), pm25.alias("pm25_present"),
                         pct.alias("pm25_availability_pct"))


def duplicate_reading_conflicts(cleaned: DataFrame) -> DataFrame:
    """Readings delivered more than once for a (station_name, ts), and whether the copies disagree.

    Repeated keys are counted first, on the two key columns alone, so that only their
    readings carry measures through an aggregation.  Agreement is tested by comparing the smallest and largest struct of the 18
    measures (NULL equals NULL), which aggregates map-side instead of collecting
    the copies.  ``winner_file`` is the file of the copy a load keeps.
    """
    values = F.struct(*[F.col(m) for m in config.MEASURES])
    key = ["station_name", "ts"]
    repeated = cleaned.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    grouped = cleaned.join(repeated, key, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
        F.min(F.struct("source_file", "row_no")).alias("_win"),
    )
    return grouped.select("station_name", "ts", "copies", "files",
                          (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
                          F.col("_win.source_file").alias("winner_file"))


def file_row_counts(rows: DataFrame) -> DataFrame:
    """``source_file, rows``: export rows per file, repeats included."""
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
