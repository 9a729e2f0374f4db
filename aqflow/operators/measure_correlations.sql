WITH names AS (
  SELECT unnest(['pm25', 'pm10', 'no', 'no2', 'nox', 'nh3', 'so2', 'co', 'ozone', 'benzene', 'toluene', 'at', 'rh', 'ws', 'wd', 'rf', 'sr', 'bp']) AS measure,
    unnest(range(18)) AS place),
wide AS (
  SELECT station_id, row_number() OVER () AS reading, [pm25, pm10, no, no2, nox, nh3, so2, co, ozone, benzene, toluene, "at", rh, ws, wd, rf, sr, bp] AS v
  FROM stored_readings),
tall AS (
  SELECT station_id, a.measure AS measure_a, b.measure AS measure_b, v[a.place + 1] AS x, v[b.place + 1] AS y
  FROM wide JOIN names a ON true JOIN names b ON a.place < b.place)
SELECT station_id, measure_a, measure_b, count(*) FILTER (x IS NOT NULL AND y IS NOT NULL) AS readings,
  CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL) AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
       THEN corr(x, y) END AS correlation
FROM tall GROUP BY station_id, measure_a, measure_b
