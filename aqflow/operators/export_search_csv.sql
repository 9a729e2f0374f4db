SELECT ts, pm25 AS value FROM stored_readings WHERE pm25 IS NOT NULL
