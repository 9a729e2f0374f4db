SELECT summary_date, round(avg_pm25 * 100) / 100 AS daily_avg_pm25, aqi_category
FROM stored_daily WHERE avg_pm25 > 60
ORDER BY avg_pm25 DESC, summary_date, station_id
LIMIT 30
