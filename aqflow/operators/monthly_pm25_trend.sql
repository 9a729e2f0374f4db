SELECT strftime(ts, '%Y-%m') AS month,
       round(avg(pm25) * 100) / 100 AS avg_pm25,
       round(max(pm25) * 100) / 100 AS peak_pm25,
       CAST(count(*) AS BIGINT) AS readings
FROM stored_readings WHERE pm25 IS NOT NULL
GROUP BY 1
