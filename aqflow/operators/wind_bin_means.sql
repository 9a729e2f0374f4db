WITH b AS (
  SELECT CASE WHEN ws > 0 AND ws <= 1 THEN 1 WHEN ws > 1 AND ws <= 2 THEN 2 WHEN ws > 2 AND ws <= 3 THEN 3
              WHEN ws > 3 AND ws <= 5 THEN 4 WHEN ws > 5 AND ws <= 100 THEN 5 END AS bin_order, pm25
  FROM stored_readings WHERE ws IS NOT NULL AND pm25 IS NOT NULL
)
SELECT ['<1 m/s', '1–2', '2–3', '3–5', '>5'][bin_order] AS wind_bin, CAST(bin_order AS INTEGER) AS bin_order,
       avg(pm25) AS pm25
FROM b WHERE bin_order IS NOT NULL GROUP BY 1, 2
