WITH c AS (SELECT aqi_category, count(*) AS days FROM stored_daily WHERE aqi_category IS NOT NULL GROUP BY 1)
SELECT aqi_category, CAST(days AS BIGINT) AS days,
       round(100.0 * days / sum(days) OVER () * 10) / 10 AS pct
FROM c
