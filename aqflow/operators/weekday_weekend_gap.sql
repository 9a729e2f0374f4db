WITH s AS (
  SELECT round_even(avg(pm25) FILTER (WHERE isodow(ts) <= 5) * 10, 0) / 10 AS wd,
         round_even(avg(pm25) FILTER (WHERE isodow(ts) >= 6) * 10, 0) / 10 AS we
  FROM stored_readings WHERE pm25 IS NOT NULL
)
SELECT wd AS weekday_pm25, we AS weekend_pm25, round_even(abs(wd - we) * 10, 0) / 10 AS gap,
       CASE WHEN wd IS NOT NULL AND we IS NOT NULL AND wd > we THEN 'Weekday' ELSE 'Weekend' END AS worse
FROM s
