WITH l AS (
  SELECT station_id, 'pm25' AS pollutant, 60.0 AS lim, pm25 AS v FROM stored_readings UNION ALL
  SELECT station_id, 'pm10', 100.0, pm10 FROM stored_readings UNION ALL
  SELECT station_id, 'no2', 80.0, no2 FROM stored_readings UNION ALL
  SELECT station_id, 'so2', 80.0, so2 FROM stored_readings UNION ALL
  SELECT station_id, 'co', 2.0, co FROM stored_readings UNION ALL
  SELECT station_id, 'ozone', 100.0, ozone FROM stored_readings
)
SELECT s.station_name AS station, l.pollutant, CAST(l.lim AS DOUBLE) AS "limit",
       CAST(count(l.v) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE l.v > l.lim) AS BIGINT) AS over_limit,
       round_even(100.0 * count(*) FILTER (WHERE l.v > l.lim) / count(l.v) * 10, 0) / 10 AS exceed_pct
FROM l JOIN stored_stations s USING (station_id)
GROUP BY 1, 2, 3
HAVING count(l.v) > 0
