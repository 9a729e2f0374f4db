WITH m AS (SELECT month(ts) AS mo, avg(pm25) AS v FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1),
w AS (SELECT mo, v FROM m ORDER BY v DESC, mo LIMIT 1),
b AS (SELECT mo, v FROM m ORDER BY v, mo LIMIT 1),
d AS (SELECT CAST(ts AS DATE) AS day, avg(pm25) AS dm FROM stored_readings GROUP BY 1)
SELECT round_even((SELECT avg(pm25) FROM stored_readings) * 10, 0) / 10 AS mean_pm25,
       round_even((SELECT max(pm25) FROM stored_readings) * 10, 0) / 10 AS peak_pm25,
       60.0::DOUBLE AS limit_pm25,
       strftime(make_date(2000, (SELECT mo FROM w), 1), '%b') AS worst_month,
       round_even((SELECT v FROM w) * 10, 0) / 10 AS worst_month_pm25,
       strftime(make_date(2000, (SELECT mo FROM b), 1), '%b') AS best_month,
       round_even((SELECT v FROM b) * 10, 0) / 10 AS best_month_pm25,
       (SELECT CAST(count(*) FILTER (WHERE dm > 60) AS BIGINT) FROM d) AS naaqs_exceed_days,
       (SELECT round_even(100.0 * count(*) FILTER (WHERE dm > 60) / greatest(count(*), 1) * 10, 0) / 10 FROM d) AS naaqs_exceed_pct
