WITH f AS (
  SELECT station_id, CAST(ts AS DATE) AS summary_date, round_even(avg(pm25) * 100, 0) / 100 AS a,
         CAST(count(pm25) AS BIGINT) AS n
  FROM stored_readings GROUP BY 1, 2
), j AS (
  SELECT coalesce(f.station_id, s.station_id) AS station_id, coalesce(f.summary_date, s.summary_date) AS summary_date,
         s.avg_pm25 AS stored_avg_pm25, f.a AS recomputed_avg_pm25, CAST(s.readings_count AS BIGINT) AS stored_count,
         f.n AS recomputed_count, f.station_id IS NOT NULL AS has_f, s.station_id IS NOT NULL AS has_s
  FROM f FULL OUTER JOIN stored_daily s ON f.station_id = s.station_id AND f.summary_date = s.summary_date
)
SELECT station_id, summary_date,
       CASE WHEN NOT has_s THEN 'missing_summary' WHEN NOT has_f THEN 'orphan_summary' ELSE 'differs' END AS status,
       stored_avg_pm25, recomputed_avg_pm25, stored_count, recomputed_count
FROM j
WHERE NOT has_s OR NOT has_f OR stored_count IS DISTINCT FROM recomputed_count
   OR stored_avg_pm25 IS DISTINCT FROM recomputed_avg_pm25
