WITH l AS (
  SELECT 'pm25' AS pollutant, 'PM2.5 (µg/m³)' AS label, pm25 AS v FROM stored_readings UNION ALL
  SELECT 'pm10', 'PM10 (µg/m³)', pm10 FROM stored_readings UNION ALL
  SELECT 'no2', 'NO₂ (µg/m³)', no2 FROM stored_readings UNION ALL
  SELECT 'so2', 'SO₂ (µg/m³)', so2 FROM stored_readings UNION ALL
  SELECT 'co', 'CO (mg/m³)', co FROM stored_readings UNION ALL
  SELECT 'ozone', 'Ozone (µg/m³)', ozone FROM stored_readings UNION ALL
  SELECT 'no', 'NO (µg/m³)', "no" FROM stored_readings UNION ALL
  SELECT 'nh3', 'NH₃ (µg/m³)', nh3 FROM stored_readings
)
SELECT pollutant, label, CAST(count(*) AS BIGINT) AS total, CAST(count(v) AS BIGINT) AS valid,
       CAST(count(*) - count(v) AS BIGINT) AS missing,
       round_even(100.0 * count(v) / count(*) * 10, 0) / 10 AS availability,
       round_even(avg(v) * 100, 0) / 100 AS mean, round_even(max(v) * 100, 0) / 100 AS max
FROM l GROUP BY 1, 2
