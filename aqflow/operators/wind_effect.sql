WITH s AS (
  SELECT avg(pm25) FILTER (WHERE ws < 1) AS calm, avg(pm25) FILTER (WHERE ws >= 3) AS windy
  FROM stored_readings WHERE pm25 IS NOT NULL AND ws IS NOT NULL
)
SELECT round_even(calm * 10, 0) / 10 AS calm_pm25, round_even(windy * 10, 0) / 10 AS windy_pm25,
       round_even((calm - windy) * 10, 0) / 10 AS wind_lift
FROM s
