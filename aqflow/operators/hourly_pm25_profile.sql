SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day,
       round(avg(pm25) * 100) / 100 AS avg_pm25,
       round(avg(pm10) * 100) / 100 AS avg_pm10,
       round(avg(no2) * 100) / 100 AS avg_no2
FROM stored_readings WHERE pm25 IS NOT NULL
GROUP BY 1
