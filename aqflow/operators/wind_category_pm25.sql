SELECT CASE WHEN ws < 1 THEN 'Calm (<1 m/s)'
            WHEN ws < 2 THEN 'Light (1-2 m/s)'
            WHEN ws < 4 THEN 'Moderate (2-4 m/s)'
            ELSE 'Strong (>4 m/s)' END AS wind_category,
       round(avg(pm25) * 100) / 100 AS avg_pm25,
       CAST(count(*) AS BIGINT) AS readings
FROM stored_readings WHERE ws IS NOT NULL AND pm25 IS NOT NULL
GROUP BY 1
