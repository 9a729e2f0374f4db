"""Station identity: naming stations from export file names and registering them.

A station export carries its station only in its file name, so every load
first maps file names to a site token and a station name, then get-or-creates
station ids by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqflow import config

# First whole ``site_<digits>`` token, bounded by underscores or the ends of the stem.
SITE_TOKEN_PATTERN = r"(?:^|_)(site_[0-9]+)(?=_|$)"
UNKNOWN_SITE = "unknown"
# What a file exported again has at the end of its stem.
COPY_MARK = r" \([0-9]+\)$"


def _squeeze(c: Column) -> Column:
    """Trim white space at both ends and collapse inner white-space runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")


def file_stem(source_file: Column) -> Column:
    """File name without its last ``.suffix``."""
    return F.regexp_replace(source_file, r"\.[^.]*$", "")


def station_from_file_name(files: DataFrame, registry: DataFrame,
                           locale: config.Locale = config.Locale(), keep: tuple[str, ...] = (),
                           ignore_copy_mark: bool = False) -> DataFrame:
    """Site token, station name and location of each export file.

    ``files`` needs ``source_file``; ``registry`` has ``site_token, display_name,
    city, state``.  A registered token gives the registry's cleaned display name
    and location; otherwise the name is parsed from the stem and the station is
    placed at ``locale``.  Whole-token matching means ``site_134`` never matches
    inside ``site_1345``.  Columns named in ``keep`` are passed through.  ``ignore_copy_mark``
    leaves a final `` (<digits>)``, which marks a file exported again, out of parsed names.
    """
    stem = file_stem(F.col("source_file"))
    token = F.regexp_extract(stem, SITE_TOKEN_PATTERN, 1)
    named = files.select(
        "source_file", *keep,
        (F.regexp_replace(stem, COPY_MARK, "") if ignore_copy_mark else stem).alias("_stem"),
        F.when(token != F.lit(""), token).otherwise(F.lit(UNKNOWN_SITE)).alias("site_token"),
    )
    reg = registry.select(
        "site_token",
        _squeeze(F.col("display_name")).alias("_reg_name"),
        F.col("city").alias("_reg_city"),
        F.col("state").alias("_reg_state"),
    ).dropDuplicates(["site_token"])
    joined = named.join(reg, "site_token", "left")
    tail = F.when(F.col("site_token") == F.lit(UNKNOWN_SITE), F.col("_stem")).otherwise(
        F.call_function("substring_index", F.col("_stem"), F.concat(F.col("site_token"), F.lit("_")), F.lit(-1)))
    parsed = _squeeze(F.replace(F.replace(tail, F.lit("_" + locale.city), F.lit("")), F.lit("_"), F.lit(" ")))
    registered = F.col("_reg_name").isNotNull()
    return joined.select(
        "source_file",
        "site_token",
        F.when(registered, F.col("_reg_name")).otherwise(parsed).alias("station_name"),
        F.when(registered, F.col("_reg_city")).otherwise(F.lit(locale.city)).alias("city"),
        F.when(registered, F.col("_reg_state")).otherwise(F.lit(locale.state)).alias("state"),
        registered.alias("registered"),
        *keep,
    )


def register_stations(candidates: DataFrame, stored: DataFrame, order: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Get-or-create stations by name; returns only the stations to add.

    ``candidates`` has ``source_file, site_token, station_name, city, state``
    for each file of the batch.  A name already stored keeps its row untouched;
    each new name takes the next id after the largest stored id, in the order of
    the first file it appears in by ``order`` (file names compare in binary), with that
    file's site and location.  The result is one row per new station, so it is as small as
    the set of newly seen stations.
    """
    first_seen = (candidates.groupBy("station_name")
                  .agg(F.min(F.struct(*order, "site_token", "city", "state")).alias("_first")))
    new = first_seen.join(stored.select("station_name"), "station_name", "left_anti")
    base_id = stored.agg(F.coalesce(F.max("station_id"), F.lit(0)).cast("long")).scalar()
    # New names in one batch are bounded by its files; numbering them in one ordered window is cheap.
    numbered = Window.orderBy(*[F.col(f"_first.{c}") for c in order], F.col("station_name"))
    return (new.withColumn("_seq", F.row_number().over(numbered))
            .select((base_id + F.col("_seq")).cast("long").alias("station_id"),
                    "station_name",
                    F.col("_first.city").alias("city"),
                    F.col("_first.state").alias("state"),
                    F.col("_first.site_token").alias("source_site"),
                    F.current_timestamp().alias("created_at")))


def with_station_names(df: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``station_name`` (as ``station``) by ``station_id``; ``inner`` drops unknown ids."""
    dim = stations.select("station_id", F.col("station_name").alias("station"))
    return df.join(dim, "station_id", how)


def unregistered_sites(file_stations: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Sites exporting data that the registry lacks, with their files, rows and parsed names.

    ``row_counts`` is ``source_file, rows`` (files without rows may be absent).
    """
    files = file_stations.where(~F.col("registered")).join(row_counts, "source_file", "left")
    return files.groupBy("site_token").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.min("source_file").alias("first_file"),
        F.sort_array(F.collect_set("station_name")).alias("station_names"),
    )
