SELECT (SELECT CAST(count(*) AS BIGINT) FROM stored_readings) AS readings,
       (SELECT CAST(min(ts) AS DATE) FROM stored_readings) AS first_date,
       (SELECT CAST(max(ts) AS DATE) FROM stored_readings) AS last_date,
       (SELECT list_sort(list(DISTINCT station_name)) FROM stored_stations) AS stations
