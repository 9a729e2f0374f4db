WITH m AS (SELECT strftime(ts, '%Y-%m') AS month, avg(pm25) AS a FROM stored_readings GROUP BY 1)
SELECT month, a AS avg_pm25,
       CASE WHEN a IS NULL THEN NULL
            WHEN a >= 0 AND a < 30 THEN 'Good' WHEN a >= 0 AND a < 60 THEN 'Satisfactory'
            WHEN a >= 0 AND a < 90 THEN 'Moderate' WHEN a >= 0 AND a < 120 THEN 'Poor'
            WHEN a >= 0 AND a < 250 THEN 'Very Poor' ELSE 'Severe' END AS cat
FROM m
