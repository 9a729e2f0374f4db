WITH f AS (SELECT source_file, coalesce(list_has_all(headers, ['Timestamp', 'PM2.5 (µg/m³)', 'PM10 (µg/m³)', 'NO2 (µg/m³)', 'SO2 (µg/m³)', 'CO (mg/m³)', 'Ozone (µg/m³)']), false) AS accepted FROM export_files),
c AS (
  SELECT source_file, count(*) AS n_read,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(ts_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
            THEN try_strptime(trim(ts_text), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S']) END) IS NULL) AS n_bad,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(ts_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
            THEN try_strptime(trim(ts_text), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S']) END) IS NOT NULL AND regexp_full_match(pm25_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS n_pm25
  FROM export_rows GROUP BY 1
), j AS (
  SELECT f.source_file, f.accepted, CAST(coalesce(c.n_read, 0) AS BIGINT) AS rows_read,
         CAST(CASE WHEN f.accepted THEN coalesce(c.n_bad, 0) ELSE 0 END AS BIGINT) AS rows_bad_ts,
         CAST(CASE WHEN f.accepted THEN coalesce(c.n_pm25, 0) ELSE 0 END AS BIGINT) AS pm25_present
  FROM f LEFT JOIN c USING (source_file)
)
SELECT source_file, accepted, rows_read, rows_bad_ts,
       CAST(CASE WHEN accepted THEN rows_read - rows_bad_ts ELSE 0 END AS BIGINT) AS rows_kept, pm25_present,
       CASE WHEN (CASE WHEN accepted THEN rows_read - rows_bad_ts ELSE 0 END) = 0 THEN NULL
            ELSE round_even(100.0 * pm25_present / (rows_read - rows_bad_ts) * 10, 0) / 10 END AS pm25_availability_pct
FROM j
