WITH l AS (
  UNPIVOT (SELECT pm25, pm10, "no", no2, nox, nh3, so2, co, ozone, benzene, toluene, "at", rh, ws, wd, rf, sr, bp
           FROM stored_readings)
  ON COLUMNS(*) INTO NAME measure VALUE value
)
SELECT measure, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY 1
