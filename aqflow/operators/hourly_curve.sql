SELECT CAST(hour(ts) AS INTEGER) AS hour, avg(pm25) AS avg_pm25,
       lpad(CAST(hour(ts) AS VARCHAR), 2, '0') || ':00' AS label
FROM stored_readings GROUP BY 1, 3
