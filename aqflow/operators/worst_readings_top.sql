SELECT ts, pm25, pm10, no2, so2, co, ozone
FROM stored_readings WHERE pm25 IS NOT NULL
ORDER BY pm25 DESC, ts, station_id
LIMIT 10
