SELECT CASE WHEN isodow(ts) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       round(avg(pm25) * 100) / 100 AS avg_pm25,
       round(avg(no2) * 100) / 100 AS avg_no2,
       round(avg(co) * 100) / 100 AS avg_co,
       CAST(count(*) AS BIGINT) AS readings
FROM stored_readings WHERE pm25 IS NOT NULL
GROUP BY 1
