SELECT round(avg(pm25) * 100) / 100 AS avg_pm25,
       round(avg(no2) * 100) / 100 AS avg_no2,
       lpad(CAST(hour(ts) AS VARCHAR), 2, '0') AS hour
FROM stored_readings WHERE pm25 IS NOT NULL AND no2 IS NOT NULL
GROUP BY 3
