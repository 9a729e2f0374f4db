SELECT CASE WHEN isodow(ts) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS dow_type, avg(pm25) AS pm25
FROM stored_readings GROUP BY 1
