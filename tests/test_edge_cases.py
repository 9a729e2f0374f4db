"""Hand-worked cases for the parsing, banding, rounding and windowing rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqflow.functions import columns as C
from aqflow.operators import analysis, insights, reports, search, stations, summary
from helpers import readings


def values(df, col):
    return [r[col] for r in df.collect()]


def test_measure_tokens_become_null(spark):
    texts = ["NA", "None", "---", "", " ", "abc", "NaN", "12d", "1,5", "<LOD", "#VALUE!", "1e5", "Infinity", "12.5", "-3", "+.5", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_number("t").alias("v"))
    assert values(df, "v") == [None] * 13 + [12.5, -3.0, 0.5, 7.0]


def test_reading_time_forms(spark):
    texts = ["2025-01-01 00:15:00", "junk", "2025-02-30 00:00:00", "2025-13-01 00:00:00", "2024-01-15 00:00",
             "2023-11-27T16:30:00", "31-12-2024 23:45", " 2025-01-01 01:00:00 ", "2025-01-01T01:00", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_reading_time("t").alias("v"))
    got = [None if v is None else str(v) for v in values(df, "v")]
    assert got == ["2025-01-01 00:15:00", None, None, None, "2024-01-15 00:00:00", "2023-11-27 16:30:00", None,
                   "2025-01-01 01:00:00", None, None, None]


def test_station_from_file_name(spark):
    registry = spark.createDataFrame([("site_101", " Station  One ", "Town", "Region", None)],
                                     "site_token string, display_name string, city string, state string, agency string")
    names = ["Raw_site_999_New_Place.csv", "my_export.csv", "x_site_1015_Other.csv", "a_site_101_Whatever_Amberfield.parquet",
             "Raw_data_15Min_2023_site_555_Old_Mill_Amberfield_AG_15Min (1).parquet", "site_12a_x.csv"]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = {r["source_file"]: (r["station_name"], r["site_token"], r["city"], r["registered"])
           for r in stations.station_from_file_name(files, registry).collect()}
    assert got["Raw_site_999_New_Place.csv"] == ("New Place", "site_999", "Amberfield", False)
    assert got["my_export.csv"] == ("my export", "unknown", "Amberfield", False)
    assert got["x_site_1015_Other.csv"] == ("Other", "site_1015", "Amberfield", False)
    assert got["a_site_101_Whatever_Amberfield.parquet"] == ("Station One", "site_101", "Town", True)
    assert got["Raw_data_15Min_2023_site_555_Old_Mill_Amberfield_AG_15Min (1).parquet"][0] == "Old Mill AG 15Min (1)"
    assert got["site_12a_x.csv"][1] == "unknown"


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (2500.0,), (None,), (700.0,)], "v double")
    assert values(df.select(C.clamp("v", 0, 1500).alias("c")), "c") == [0.0, 1500.0, None, 700.0]


def test_aqi_bands(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 30.0, 60.0, 90.0, 120.0, 250.0, None, -1.0, 29.999]], "v double")
    assert values(df.select(C.aqi_band("v").alias("b")), "b") == [
        "Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe", None, "Severe", "Good"]


def test_dominant_pollutant(spark):
    df = spark.createDataFrame([(60.0, 100.0, 80.0, 80.0), (None, None, 40.0, 60.0), (None, None, None, None),
                                (6.0, 5.0, 1.0, 1.0)], "a double, b double, c double, d double")
    dom = C.dominant_pollutant({"pm25": F.col("a"), "pm10": F.col("b"), "no2": F.col("c"), "so2": F.col("d")})
    assert values(df.select(dom.alias("x")), "x") == ["PM25", "SO2", None, "PM25"]


def test_daily_rounding_and_band_use_unrounded_mean(spark):
    r = readings(spark, [{"ts": "2025-01-01 00:00:00", "pm25": 59.992}, {"ts": "2025-01-01 00:15:00", "pm25": 60.0},
                         {"ts": "2025-01-02 00:00:00", "pm25": 0.0}, {"ts": "2025-01-02 00:15:00", "pm25": 0.25},
                         {"ts": "2025-01-03 00:00:00", "pm10": 5.0}])
    d = {row["summary_date"].day: row for row in summary.daily_summary(r).collect()}
    assert (d[1]["avg_pm25"], d[1]["aqi_category"]) == (60.0, "Satisfactory")
    assert d[2]["avg_pm25"] == 0.12
    assert (d[3]["avg_pm25"], d[3]["readings_count"], d[3]["aqi_category"], d[3]["dominant_poll"]) == (None, 0, None, "PM10")
    q1 = {row["month"]: row["avg_pm25"] for row in analysis.monthly_pm25_trend(r.where(F.dayofmonth("ts") == 2)).collect()}
    assert q1 == {"2025-01": 0.13}
    top = analysis.exceedance_days_top(summary.daily_summary(r))
    assert top.count() == 0


def test_months_pooled_across_years(spark):
    r = readings(spark, [{"ts": "2024-01-05 00:00:00", "pm25": 10.0}, {"ts": "2025-01-05 00:00:00", "pm25": 90.0},
                         {"ts": "2025-02-05 00:00:00", "pm25": 60.0}])
    assert analysis.monthly_pm25_trend(r).count() == 3
    m = insights.month_extremes(r).first()
    assert (m["worst_month"], m["worst_month_pm25"], m["best_month"], m["best_month_pm25"]) == ("Feb", 60.0, "Jan", 50.0)


def test_exceedance_days_pool_stations(spark):
    r = readings(spark, [{"ts": "2025-01-01 00:00:00", "pm25": 70.0}, {"ts": "2025-01-02 00:00:00", "pm25": 60.0},
                         {"ts": "2025-01-03 00:00:00", "pm10": 1.0}])
    e = insights.exceedance_day_share(r).first()
    assert (e["naaqs_exceed_days"], e["naaqs_exceed_pct"]) == (1, 33.3)
    r2 = readings(spark, [{"station_id": 1, "ts": "2025-01-01 00:00:00", "pm25": 100.0},
                          {"station_id": 2, "ts": "2025-01-01 00:00:00", "pm25": 10.0},
                          {"station_id": 2, "ts": "2025-01-01 00:15:00", "pm25": 10.0}])
    assert insights.exceedance_day_share(r2).first()["naaqs_exceed_days"] == 0
    assert analysis.exceedance_days_top(summary.daily_summary(r2)).count() == 1


def test_three_wind_schemes(spark):
    r = readings(spark, [{"ts": f"2025-01-01 0{i}:00:00", "ws": ws, "pm25": 10.0 * (i + 1)}
                         for i, ws in enumerate([0.0, 1.0, 2.0, 3.0, 4.0, 101.0])])
    cls = {row["wind_category"]: row["readings"] for row in analysis.wind_category_pm25(r).collect()}
    assert cls == {"Calm (<1 m/s)": 1, "Light (1-2 m/s)": 1, "Moderate (2-4 m/s)": 2, "Strong (>4 m/s)": 2}
    bins = {row["wind_bin"]: row["pm25"] for row in reports.wind_bin_means(r).collect()}
    assert bins == {"<1 m/s": 20.0, "1–2": 30.0, "2–3": 40.0, "3–5": 50.0}
    w = insights.wind_effect(r).first()
    assert (w["calm_pm25"], w["windy_pm25"], w["wind_lift"]) == (10.0, 50.0, -40.0)


def test_wind_mean_of_zero_is_a_value(spark):
    r = readings(spark, [{"ts": "2025-01-01 00:00:00", "ws": 0.5, "pm25": 0.0},
                         {"ts": "2025-01-01 01:00:00", "ws": 5.0, "pm25": 10.0}])
    w = insights.wind_effect(r).first()
    assert (w["calm_pm25"], w["windy_pm25"], w["wind_lift"]) == (0.0, 10.0, -10.0)


def test_trend_weights_readings_heatmap_weights_days(spark):
    r = readings(spark, [{"ts": "2025-01-01 00:00:00", "pm25": 10.0}, {"ts": "2025-01-01 00:15:00", "pm25": 10.0},
                         {"ts": "2025-01-01 00:30:00", "pm25": 10.0}, {"ts": "2025-01-02 00:00:00", "pm25": 50.0}])
    st = spark.createDataFrame([(1, "S1", "C", "S", None, None)],
                               "station_id long, station_name string, city string, state string, source_site string, created_at timestamp")
    assert reports.station_month_trend(r, st).first()["avg_pm25"] == 20.0
    assert reports.station_month_heatmap(summary.daily_summary(r), st).first()["avg_pm25"] == 30.0


def test_rolling_window_counts_days_with_data(spark):
    rows = [{"ts": f"2025-01-0{d} 00:00:00", "pm25": 10.0 * d} for d in range(1, 8)]
    rows.append({"ts": "2025-01-20 00:00:00", "pm25": 80.0})
    out = {r["day"].day: r["rolling_7day_avg"] for r in analysis.rolling_7day_pm25(readings(spark, rows)).collect()}
    assert out[1] == 10.0 and out[20] == 50.0


def test_range_stats_and_exceedance_share(spark):
    r = readings(spark, [{"ts": f"2025-01-01 0{i}:00:00", "pm25": v} for i, v in enumerate([10.0, 20.0, 30.0, 40.0])])
    s = search.range_stats(r, "pm25").first()
    assert (s["records"], s["avg"], s["max"], s["min"], s["p95"]) == (4, 25.0, 40.0, 10.0, 38.5)
    r2 = readings(spark, [{"ts": "2025-01-01 00:00:00", "pm25": 60.0}, {"ts": "2025-01-01 01:00:00", "pm25": 61.0},
                          {"ts": "2025-01-01 02:00:00"}])
    e = search.exceedance_share(r2, "pm25").first()
    assert (e["limit"], e["exceed_pct"], e["within_limit"]) == (60.0, 50.0, False)
    assert search.exceedance_share(r2, "no").count() == 0
    empty = search.range_stats(r.limit(0), "pm25").first()
    assert (empty["records"], empty["avg"], empty["p95"]) == (0, None, None)


def test_date_range_is_inclusive_of_whole_end_day(spark):
    r = readings(spark, [{"ts": "2025-01-31 23:45:00", "pm25": 1.0}, {"ts": "2025-02-01 00:00:00", "pm25": 2.0}])
    st = spark.createDataFrame([], "station_id long, station_name string")
    got = search.filter_search(r, st, dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert [row["pm25"] for row in got.collect()] == [1.0]


def test_weekday_weekend_gap_tie_counts_as_weekend(spark):
    # 2025-01-06 is a Monday, 2025-01-11 a Saturday.
    r = readings(spark, [{"ts": "2025-01-06 00:00:00", "pm25": 40.0}, {"ts": "2025-01-11 00:00:00", "pm25": 40.0}])
    g = insights.weekday_weekend_gap(r).first()
    assert (g["weekday_pm25"], g["weekend_pm25"], g["gap"], g["worse"]) == (40.0, 40.0, 0.0, "Weekend")


def test_insights_of_empty_readings_are_one_null_row(spark):
    r = readings(spark, [])
    rec = insights.insights(r).collect()
    assert len(rec) == 1 and rec[0]["worst_month"] is None and rec[0]["naaqs_exceed_days"] == 0


def test_register_stations_same_name_second_site(spark):
    stored = spark.createDataFrame([(5, "Alpha", "C", "S", "site_1", None)],
                                   "station_id long, station_name string, city string, state string, source_site string, created_at timestamp")
    cands = spark.createDataFrame([("b.csv", "site_2", "Alpha", "C", "S"), ("z.csv", "site_9", "Zed", "C", "S"),
                                   ("c.csv", "site_3", "Beta", "C", "S"), ("a.csv", "site_4", "Zed", "C", "S")],
                                  "source_file string, site_token string, station_name string, city string, state string")
    new = {r["station_name"]: (r["station_id"], r["source_site"]) for r in stations.register_stations(cands, stored).collect()}
    assert new == {"Zed": (6, "site_4"), "Beta": (7, "site_3")}
