WITH m AS (SELECT month(ts) AS mo, avg(pm25) AS v FROM stored_readings WHERE pm25 IS NOT NULL GROUP BY 1),
w AS (SELECT mo, v FROM m ORDER BY v DESC, mo LIMIT 1),
b AS (SELECT mo, v FROM m ORDER BY v, mo LIMIT 1)
SELECT strftime(make_date(2000, (SELECT mo FROM w), 1), '%b') AS worst_month,
       round_even((SELECT v FROM w) * 10, 0) / 10 AS worst_month_pm25,
       strftime(make_date(2000, (SELECT mo FROM b), 1), '%b') AS best_month,
       round_even((SELECT v FROM b) * 10, 0) / 10 AS best_month_pm25
