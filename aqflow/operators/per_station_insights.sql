WITH m AS (SELECT station_id, month(ts) AS k, avg(pm25) AS v FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1, 2),
mw AS (SELECT station_id, arg_max(k, (v, -k)) AS wk, max(v) AS wv, arg_min(k, (v, k)) AS bk, min(v) AS bv FROM m GROUP BY 1),
h AS (SELECT station_id, hour(ts) AS k, avg(pm25) AS v FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1, 2),
hw AS (SELECT station_id, arg_max(k, (v, -k)) AS wk, max(v) AS wv, arg_min(k, (v, k)) AS bk, min(v) AS bv FROM h GROUP BY 1),
dt AS (SELECT station_id,
              avg(pm25) FILTER (WHERE isodow(ts) <= 5) AS wd, avg(pm25) FILTER (WHERE isodow(ts) >= 6) AS we,
              avg(pm25) FILTER (WHERE ws < 1) AS calm, avg(pm25) FILTER (WHERE ws >= 3) AS windy
       FROM stored_readings GROUP BY 1),
d AS (SELECT station_id, CAST(ts AS DATE) AS day, avg(pm25) AS dm FROM stored_readings GROUP BY 1, 2),
ex AS (SELECT station_id, count(*) FILTER (WHERE dm > 60) AS n, count(*) AS days FROM d GROUP BY 1)
SELECT dt.station_id,
       strftime(make_date(2000, CAST(mw.wk AS INTEGER), 1), '%b') AS worst_month, round_even(mw.wv * 10, 0) / 10 AS worst_month_pm25,
       strftime(make_date(2000, CAST(mw.bk AS INTEGER), 1), '%b') AS best_month, round_even(mw.bv * 10, 0) / 10 AS best_month_pm25,
       lpad(CAST(hw.wk AS VARCHAR), 2, '0') || ':00' AS worst_hour, round_even(hw.wv * 10, 0) / 10 AS worst_hour_pm25,
       lpad(CAST(hw.bk AS VARCHAR), 2, '0') || ':00' AS best_hour, round_even(hw.bv * 10, 0) / 10 AS best_hour_pm25,
       round_even(dt.wd * 10, 0) / 10 AS weekday_pm25, round_even(dt.we * 10, 0) / 10 AS weekend_pm25,
       CAST(ex.n AS BIGINT) AS naaqs_exceed_days, round_even(100.0 * ex.n / greatest(ex.days, 1) * 10, 0) / 10 AS naaqs_exceed_pct,
       round_even(dt.calm * 10, 0) / 10 AS calm_pm25, round_even(dt.windy * 10, 0) / 10 AS windy_pm25,
       round_even((dt.calm - dt.windy) * 10, 0) / 10 AS wind_lift
FROM dt LEFT JOIN mw USING (station_id) LEFT JOIN hw USING (station_id) LEFT JOIN ex USING (station_id)
