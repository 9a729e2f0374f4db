SELECT aqi_category AS category, CAST(count(*) AS BIGINT) AS days
FROM stored_daily WHERE aqi_category IS NOT NULL GROUP BY 1
