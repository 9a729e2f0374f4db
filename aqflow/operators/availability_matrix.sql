WITH m AS (
  SELECT month(ts) AS month_no, count(*) AS n, count(pm25) AS pm25, count(pm10) AS pm10, count(no2) AS no2,
         count(so2) AS so2, count(co) AS co, count(ozone) AS ozone, count("no") AS "no", count(nh3) AS nh3
  FROM stored_readings GROUP BY 1
), u AS (
  UNPIVOT m ON pm25, pm10, no2, so2, co, ozone, "no", nh3 INTO NAME pollutant VALUE valid
)
SELECT pollutant, CAST(month_no AS INTEGER) AS month_no, strftime(make_date(2000, CAST(month_no AS INTEGER), 1), '%b') AS month,
       round_even(100.0 * valid / n * 10, 0) / 10 AS availability
FROM u
