SELECT 60.0::DOUBLE AS "limit",
       round_even(100.0 * count(*) FILTER (WHERE pm25 > 60) / nullif(count(pm25), 0) * 10, 0) / 10 AS exceed_pct,
       CASE WHEN count(pm25) = 0 THEN NULL ELSE count(*) FILTER (WHERE pm25 > 60) = 0 END AS within_limit
FROM stored_readings
