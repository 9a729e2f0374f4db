SELECT station_id, CAST(ts AS DATE) AS day,
       CAST(count(*) FILTER (WHERE minute(ts) % 15 = 0 AND second(ts) = 0) AS BIGINT) AS slots,
       CAST(96 - count(*) FILTER (WHERE minute(ts) % 15 = 0 AND second(ts) = 0) AS BIGINT) AS missing_slots,
       round_even(100.0 * count(*) FILTER (WHERE minute(ts) % 15 = 0 AND second(ts) = 0 AND pm25 IS NOT NULL) / 96 * 10, 0) / 10 AS pm25_coverage_pct
FROM stored_readings GROUP BY 1, 2
