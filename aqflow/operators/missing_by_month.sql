SELECT strftime(ts, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS total_slots,
       CAST(count(*) FILTER (WHERE pm25 IS NULL) AS BIGINT) AS missing_pm25,
       CAST(count(*) FILTER (WHERE pm10 IS NULL) AS BIGINT) AS missing_pm10,
       round(100.0 * count(pm25) / count(*) * 10) / 10 AS pm25_availability_pct
FROM stored_readings
GROUP BY 1
