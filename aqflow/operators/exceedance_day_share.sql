WITH d AS (SELECT CAST(ts AS DATE) AS day, avg(pm25) AS m FROM stored_readings GROUP BY 1)
SELECT CAST(count(*) FILTER (WHERE m > 60) AS BIGINT) AS naaqs_exceed_days,
       round_even(100.0 * count(*) FILTER (WHERE m > 60) / greatest(count(*), 1) * 10, 0) / 10 AS naaqs_exceed_pct
FROM d
