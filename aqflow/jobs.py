"""Runnable jobs: each reads the tables of one folder and returns its result as a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is a folder of Parquet tables
(``export_rows``, ``export_files``, ``site_registry``, ``stored_stations``,
``stored_readings``, ``stored_daily``), plus keyword parameters with defaults.
Jobs that read only stored tables also take a ``Warehouse`` as ``base`` and then
cover all that was loaded into it.
Jobs that write (loads, quarantine, audit, insights, CSV export, streams) put
their output in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) unless given a ``target``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.operators import (
    analysis, cleaning, copies, correlations, episodes, estimates, forecasts, insights, quality, reports, search, stations, summary, trends)
from aqflow.session import new_run_dir
from aqflow.sources.tables import Tables, spread
from aqflow.sources.warehouse import Warehouse


def _t(spark: SparkSession, base: str | Warehouse) -> Tables | Warehouse:
    return base if isinstance(base, Warehouse) else Tables(spark, base)


# ---- ingest-side views -------------------------------------------------------------------

def station_from_file_name(spark: SparkSession, base: str) -> DataFrame:
    """Site token, station name and location of every landed export file."""
    t = _t(spark, base)
    return stations.station_from_file_name(t.export_files, t.site_registry)


def cleaned_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed, clamped readings of all accepted export rows, tagged with site and station."""
    t = _t(spark, base)
    return cleaning.cleaned_readings(spread(t.export_rows), t.export_files, t.site_registry)


def _stored(df: DataFrame, label: str, target: str | None) -> DataFrame:
    """Write ``df`` as a table to ``target``, by default a new folder of the shared one, and read it back."""
    target = target or new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def ingest_audit(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the audit table: per landed file rows read, dropped for bad time text, kept, and PM2.5 availability."""
    t = _t(spark, base)
    return _stored(cleaning.ingest_audit(t.export_rows, t.export_files), "ingest-audit", target)


def rejected_export_rows(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table: export rows no load accepts, with the reason."""
    t = _t(spark, base)
    return _stored(cleaning.rejected_export_rows(t.export_rows, t.export_files), "rejected-rows", target)


def duplicate_reading_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Readings delivered more than once per station and time, and whether the copies disagree."""
    return cleaning.duplicate_reading_conflicts(cleaned_readings(spark, base))


def unregistered_sites(spark: SparkSession, base: str) -> DataFrame:
    """Sites that export data but are missing from the registry, with their volume."""
    t = _t(spark, base)
    named = stations.station_from_file_name(t.export_files, t.site_registry)
    return stations.unregistered_sites(named, cleaning.file_row_counts(t.export_rows))


def find_copied_exports(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of export files with the same measurements, and whether they name the same site."""
    return copies.find_copied_exports(cleaned_readings(spark, base))


def monthly_mean_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How each export that arrived changed the monthly PM2.5 mean of its station."""
    t = _t(spark, base)
    deliveries = cleaning.cleaned_readings(spread(t.export_rows), t.export_files, t.site_registry, ignore_copy_mark=True)
    return trends.monthly_mean_revisions(deliveries, t.export_files, t.stored_readings, t.stored_stations)


# ---- daily summaries ---------------------------------------------------------------------

def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings rolled up per station-day with AQI category and dominant pollutant."""
    return summary.daily_summary(_t(spark, base).stored_readings)


def daily_summary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Station-days where stored summaries and the readings disagree."""
    t = _t(spark, base)
    return summary.daily_summary_drift(t.stored_readings, t.stored_daily)


# ---- analysis queries --------------------------------------------------------------------

def monthly_pm25_trend(spark: SparkSession, base: str) -> DataFrame:
    return analysis.monthly_pm25_trend(_t(spark, base).stored_readings)


def hourly_pm25_profile(spark: SparkSession, base: str) -> DataFrame:
    return analysis.hourly_pm25_profile(_t(spark, base).stored_readings)


def exceedance_days_top(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    return analysis.exceedance_days_top(_t(spark, base).stored_daily, k)


def worst_readings_top(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return analysis.worst_readings_top(_t(spark, base).stored_readings, k)


def pm25_no2_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return analysis.pm25_no2_by_hour(_t(spark, base).stored_readings)


def missing_by_month(spark: SparkSession, base: str) -> DataFrame:
    return analysis.missing_by_month(_t(spark, base).stored_readings)


def wind_category_pm25(spark: SparkSession, base: str) -> DataFrame:
    return analysis.wind_category_pm25(_t(spark, base).stored_readings)


def day_type_comparison(spark: SparkSession, base: str) -> DataFrame:
    return analysis.day_type_comparison(_t(spark, base).stored_readings)


def rolling_7day_pm25(spark: SparkSession, base: str) -> DataFrame:
    return analysis.rolling_7day_pm25(_t(spark, base).stored_readings)


def category_share(spark: SparkSession, base: str) -> DataFrame:
    return analysis.category_share(_t(spark, base).stored_daily)


# ---- insights ----------------------------------------------------------------------------

def month_extremes(spark: SparkSession, base: str) -> DataFrame:
    return insights.month_extremes(_t(spark, base).stored_readings)


def hour_extremes(spark: SparkSession, base: str) -> DataFrame:
    return insights.hour_extremes(_t(spark, base).stored_readings)


def weekday_weekend_gap(spark: SparkSession, base: str) -> DataFrame:
    return insights.weekday_weekend_gap(_t(spark, base).stored_readings)


def exceedance_day_share(spark: SparkSession, base: str) -> DataFrame:
    return insights.exceedance_day_share(_t(spark, base).stored_readings)


def wind_effect(spark: SparkSession, base: str) -> DataFrame:
    return insights.wind_effect(_t(spark, base).stored_readings)


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    return insights.overview_kpis(_t(spark, base).stored_readings)


def per_station_insights(spark: SparkSession, base: str) -> DataFrame:
    return insights.per_station_insights(_t(spark, base).stored_readings)


# ---- reports -----------------------------------------------------------------------------

def category_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_counts(_t(spark, base).stored_daily)


def monthly_band_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_band_trend(_t(spark, base).stored_readings)


def station_month_trend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.station_month_trend(t.stored_readings, t.stored_stations)


def station_month_heatmap(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.station_month_heatmap(t.stored_daily, t.stored_stations)


def hourly_curve(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_curve(_t(spark, base).stored_readings)


def wind_bin_means(spark: SparkSession, base: str) -> DataFrame:
    return reports.wind_bin_means(_t(spark, base).stored_readings)


def day_type_means(spark: SparkSession, base: str) -> DataFrame:
    return reports.day_type_means(_t(spark, base).stored_readings)


def pollutant_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.pollutant_mix(_t(spark, base).stored_readings)


def worst_day_per_station(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.worst_day_per_station(t.stored_daily, t.stored_stations)


def station_ranking(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.station_ranking(t.stored_readings, t.stored_stations)


def city_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.city_monthly_trend(t.stored_readings, t.stored_stations)


def station_year_exceedance(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.station_year_exceedance(t.stored_daily, t.stored_stations)


def station_exceedance_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Per station and pollutant with a limit: readings above it and their share."""
    t = _t(spark, base)
    return reports.station_exceedance_matrix(t.stored_readings, t.stored_stations)


def approx_station_month_p95(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.approx_station_month_p95(t.stored_readings, t.stored_stations)


def exceedance_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken periods in which a station's 24-hour PM2.5 mean stays above the limit."""
    return episodes.exceedance_episodes(_t(spark, base).stored_readings)


def measure_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every pair of measures at each station."""
    return correlations.measure_correlations(_t(spark, base).stored_readings)


# ---- quality -----------------------------------------------------------------------------

def availability_matrix(spark: SparkSession, base: str) -> DataFrame:
    return quality.availability_matrix(_t(spark, base).stored_readings)


def pollutant_completeness(spark: SparkSession, base: str) -> DataFrame:
    return quality.pollutant_completeness(_t(spark, base).stored_readings)


def describe_measures(spark: SparkSession, base: str) -> DataFrame:
    return quality.describe_measures(_t(spark, base).stored_readings)


def station_data_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per station-day: 15-minute slots present and missing, and PM2.5 coverage."""
    return quality.station_data_gaps(_t(spark, base).stored_readings)


def station_month_p95(spark: SparkSession, base: str) -> DataFrame:
    """Exact PM2.5 95th percentile per station and month (beside the approximate one)."""
    t = _t(spark, base)
    return reports.station_month_p95_exact(t.stored_readings, t.stored_stations)


def estimate_missing_pm25(spark: SparkSession, base: str) -> DataFrame:
    """Estimated PM2.5 of readings that lack it, and of the days held out to judge the estimates."""
    return estimates.estimate_missing_pm25(_t(spark, base).stored_readings)


def estimate_error(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the PM2.5 estimates beside that of each station's mean."""
    return estimates.estimate_error(_t(spark, base).stored_readings)


def forecast_next_day_pm25(spark: SparkSession, base: str) -> DataFrame:
    """Mean PM2.5 forecast for each station's coming day, and for every past day from the days before it."""
    return forecasts.forecast_next_day_pm25(_t(spark, base).stored_readings)


def forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of the forecasts of past days beside that of the station's mean so far."""
    return forecasts.forecast_error(_t(spark, base).stored_readings)


# ---- search ------------------------------------------------------------------------------

def _month_col(readings: DataFrame) -> str | None:
    """The partition column of a warehouse's readings."""
    return "month" if "month" in readings.columns else None


def _search(spark: SparkSession, base: str, d_from, d_to, station) -> DataFrame:
    t = _t(spark, base)
    readings = t.stored_readings
    if d_from is None or d_to is None:
        # No range given: the whole stored record.
        ext = readings.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if ext["lo"] is None:
            return readings.limit(0)
        d_from = d_from or ext["lo"].date()
        d_to = d_to or ext["hi"].date()
    return search.filter_search(readings, t.stored_stations, d_from, d_to, station, _month_col(readings))


def station_date_series(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                        station: str | None = None) -> DataFrame:
    return search.station_date_series(_search(spark, base, d_from, d_to, station), p)


def resample_hourly(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                    station: str | None = None) -> DataFrame:
    return search.resample_hourly(_search(spark, base, d_from, d_to, station), p)


def resample_daily(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                   station: str | None = None) -> DataFrame:
    return search.resample_daily(_search(spark, base, d_from, d_to, station), p)


def range_stats(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                station: str | None = None) -> DataFrame:
    return search.range_stats(_search(spark, base, d_from, d_to, station), p)


def exceedance_share(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                     station: str | None = None) -> DataFrame:
    return search.exceedance_share(_search(spark, base, d_from, d_to, station), p)


def approx_range_p95(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                     station: str | None = None) -> DataFrame:
    return search.approx_range_p95(_search(spark, base, d_from, d_to, station), p)


def dataset_extent(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return search.dataset_extent(t.stored_readings, t.stored_stations)



# ---- loads -------------------------------------------------------------------------------

def open_warehouse(spark: SparkSession, base: str, target: str | None = None):
    """A warehouse at ``target`` (default: a fresh folder under the shared folder) that
    adopts the stored tables of ``base`` as its earlier loads."""
    wh = Warehouse(spark, target or new_run_dir(spark, "warehouse"))
    wh.adopt(base)
    return wh


def _load(spark: SparkSession, base: str, target: str | None, **kw):
    from aqflow.plans.load import run_load
    wh = open_warehouse(spark, base, target)
    t = _t(spark, base)
    return run_load(spark, wh, spread(t.export_rows), t.export_files, t.site_registry, **kw)


def register_stations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The station table after registering this batch's new station names."""
    res = _load(spark, base, target, steps=("stations",))
    return res.warehouse.stations().drop("load_id")


def ingest_exports(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One full load run; returns the readings it appended."""
    return _load(spark, base, target).appended_readings()


def run_load_command(spark: SparkSession, base: str, file: str | None = None, target: str | None = None) -> DataFrame:
    """One load run over all landed files, or only ``file``; returns what each file added."""
    t = _t(spark, base)
    rows, files = t.export_rows, t.export_files
    if file is not None:
        rows, files = (df.where(F.col("source_file") == file) for df in (rows, files))
        if files.isEmpty():
            raise FileNotFoundError(f"no landed file {file!r} in {base}")
    from aqflow.plans.load import run_load
    return run_load(spark, open_warehouse(spark, base, target), rows if file else spread(rows), files, t.site_registry).files(files, t.site_registry)


def station_report_after_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load all landed files, then report on every station from the tables the load wrote."""
    wh = _load(spark, base, target).warehouse
    return reports.station_report(wh.stored_readings, wh.stored_daily, wh.stored_stations)


def apply_revised_exports(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replace stored readings by newer deliveries; returns the summaries of all days with a delivery."""
    from aqflow.plans.revise import apply_revisions
    t = _t(spark, base)
    return apply_revisions(spark, open_warehouse(spark, base, target), spread(t.export_rows), t.export_files, t.site_registry)


def merge_split_stations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load all landed files, then merge the stations of each site; returns where each station went."""
    from aqflow.plans.merge import merge_split_stations as merge
    return merge(_load(spark, base, target, steps=("stations", "batch", "readings", "daily_summary")).warehouse)


def withdraw_exports(spark: SparkSession, base: str, files: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Load all landed files, then take ``files`` back out, by default all that were exported again; returns what became of their readings."""
    from aqflow.plans.withdraw import withdraw_exports as withdraw
    t, wh = _t(spark, base), _load(spark, base, target, steps=("stations", "batch", "readings", "daily_summary")).warehouse
    named = None if files is None else spark.createDataFrame([(f,) for f in files], "source_file string")
    return withdraw(spark, wh, spread(t.export_rows), t.export_files, t.site_registry, named)


def long_term_trend(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load all landed files, then tell how PM2.5 changes over the years at each station."""
    return trends.long_term_trend(_load(spark, base, target, steps=("stations", "batch", "readings")).warehouse.stored_readings)


def append_daily_summaries(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """A load run up to its daily summaries; returns the station-day summaries it appended."""
    return _load(spark, base, target, steps=("stations", "batch", "daily_summary")).appended_daily()


def build_insights_record(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """A load run up to its insights; returns the insights record it stored."""
    return _load(spark, base, target, steps=("stations", "batch", "insights")).warehouse.insights()


def export_search_csv(spark: SparkSession, base: str, p: str = "pm25", d_from=None, d_to=None,
                      station: str | None = None, granularity: str = "raw", prefix: str = "search",
                      target: str | None = None) -> DataFrame:
    """Write the search result as one CSV file and return the file read back."""
    from aqflow.sources.csv_export import export_file_name, read_export, write_single_csv
    t = _t(spark, base)
    if d_from is None or d_to is None:
        ext = t.stored_readings.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        d_from = d_from or (ext["lo"].date() if ext["lo"] else None)
        d_to = d_to or (ext["hi"].date() if ext["hi"] else None)
    filtered = (search.filter_search(t.stored_readings, t.stored_stations, d_from, d_to, station, _month_col(t.stored_readings))
                if d_from is not None else t.stored_readings.limit(0))
    result = search.resample(filtered, p, granularity)
    folder = target or new_run_dir(spark, "export")
    path = write_single_csv(result, folder, export_file_name(prefix, p, d_from, d_to), p)
    return read_export(spark, path)
