SELECT s.city, strftime(r.ts, '%Y-%m') AS month, CAST(count(r.pm25) AS BIGINT) AS readings,
       avg(r.pm25) AS avg_pm25, CAST(count(DISTINCT r.station_id) AS BIGINT) AS stations
FROM stored_readings r JOIN stored_stations s USING (station_id)
GROUP BY 1, 2
