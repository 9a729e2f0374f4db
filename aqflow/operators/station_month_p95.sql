SELECT s.station_name AS station, strftime(r.ts, '%Y-%m') AS month, CAST(count(r.pm25) AS BIGINT) AS readings,
       quantile_cont(r.pm25, 0.95) AS p95
FROM stored_readings r JOIN stored_stations s USING (station_id)
WHERE r.pm25 IS NOT NULL
GROUP BY 1, 2
