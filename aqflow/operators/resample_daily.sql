SELECT CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts, avg(pm25) AS value FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1
