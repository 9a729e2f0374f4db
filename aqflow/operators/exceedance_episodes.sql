WITH means AS (
  SELECT station_id, ts, avg(pm25) OVER (PARTITION BY station_id ORDER BY ts
    RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS mean_24h
  FROM stored_readings WHERE pm25 IS NOT NULL),
marked AS (
  SELECT *, mean_24h > 60 AS is_over,
    CASE WHEN mean_24h > 60 AND lag(mean_24h) OVER w > 60 AND ts - lag(ts) OVER w < INTERVAL 24 HOURS THEN 0 ELSE 1 END AS opens
  FROM means WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(mean_24h) AS peak_24h,
  CASE WHEN max(mean_24h) < 90 THEN 'Moderate' WHEN max(mean_24h) < 120 THEN 'Poor' WHEN max(mean_24h) < 250 THEN 'Very Poor' ELSE 'Severe' END AS category
FROM runs WHERE is_over GROUP BY station_id, run
