WITH d AS (
  SELECT CAST(ts AS DATE) AS day, avg(pm25) AS m
  FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1
)
SELECT day, round(m * 100) / 100 AS daily_avg,
       round(avg(m) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100) / 100 AS rolling_7day_avg
FROM d
