WITH a AS (SELECT avg(pm25) AS pm25, avg(pm10) AS pm10, avg(no2) AS no2, avg(so2) AS so2,
                  avg(co) AS co, avg(ozone) AS ozone FROM stored_readings),
l AS (
  SELECT 'PM2.5 (µg/m³)' AS pollutant, pm25 AS v FROM a UNION ALL
  SELECT 'PM10 (µg/m³)', pm10 FROM a UNION ALL
  SELECT 'NO₂ (µg/m³)', no2 FROM a UNION ALL
  SELECT 'SO₂ (µg/m³)', so2 FROM a UNION ALL
  SELECT 'CO (mg/m³)', co FROM a UNION ALL
  SELECT 'Ozone (µg/m³)', ozone FROM a
)
SELECT pollutant, round_even(v * 100, 0) / 100 AS avg FROM l WHERE v IS NOT NULL
