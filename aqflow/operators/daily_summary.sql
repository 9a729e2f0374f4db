WITH a AS (
  SELECT station_id, CAST(ts AS DATE) AS summary_date,
         avg(pm25) AS p25, max(pm25) AS mx, avg(pm10) AS p10, avg(no2) AS n2, avg(so2) AS s2,
         avg(co) AS c, avg(ozone) AS o, count(pm25) AS n
  FROM stored_readings GROUP BY 1, 2
)
SELECT station_id, summary_date,
       round_even(p25 * 100, 0) / 100 AS avg_pm25, round_even(mx * 100, 0) / 100 AS max_pm25,
       round_even(p10 * 100, 0) / 100 AS avg_pm10, round_even(n2 * 100, 0) / 100 AS avg_no2,
       round_even(s2 * 100, 0) / 100 AS avg_so2, round_even(c * 100, 0) / 100 AS avg_co,
       round_even(o * 100, 0) / 100 AS avg_ozone,
       CASE WHEN p25 IS NULL THEN NULL
            WHEN p25 >= 0 AND p25 < 30 THEN 'Good' WHEN p25 >= 0 AND p25 < 60 THEN 'Satisfactory'
            WHEN p25 >= 0 AND p25 < 90 THEN 'Moderate' WHEN p25 >= 0 AND p25 < 120 THEN 'Poor'
            WHEN p25 >= 0 AND p25 < 250 THEN 'Very Poor' ELSE 'Severe' END AS aqi_category,
       CASE WHEN p25 IS NULL AND p10 IS NULL AND n2 IS NULL AND s2 IS NULL THEN NULL
            WHEN coalesce(p25 / 60, -1e300) >= greatest(coalesce(p10 / 100, -1e300), coalesce(n2 / 80, -1e300), coalesce(s2 / 80, -1e300)) THEN 'PM25'
            WHEN coalesce(p10 / 100, -1e300) >= greatest(coalesce(n2 / 80, -1e300), coalesce(s2 / 80, -1e300)) THEN 'PM10'
            WHEN coalesce(n2 / 80, -1e300) >= coalesce(s2 / 80, -1e300) THEN 'NO2'
            ELSE 'SO2' END AS dominant_poll,
       CAST(n AS BIGINT) AS readings_count
FROM a
