WITH h AS (SELECT hour(ts) AS hr, avg(pm25) AS v FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1),
w AS (SELECT hr, v FROM h ORDER BY v DESC, hr LIMIT 1),
b AS (SELECT hr, v FROM h ORDER BY v, hr LIMIT 1)
SELECT lpad(CAST((SELECT hr FROM w) AS VARCHAR), 2, '0') || ':00' AS worst_hour,
       round_even((SELECT v FROM w) * 10, 0) / 10 AS worst_hour_pm25,
       lpad(CAST((SELECT hr FROM b) AS VARCHAR), 2, '0') || ':00' AS best_hour,
       round_even((SELECT v FROM b) * 10, 0) / 10 AS best_hour_pm25
