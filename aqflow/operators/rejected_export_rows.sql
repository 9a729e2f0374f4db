WITH f AS (SELECT source_file, coalesce(list_has_all(headers, ['Timestamp', 'PM2.5 (µg/m³)', 'PM10 (µg/m³)', 'NO2 (µg/m³)', 'SO2 (µg/m³)', 'CO (mg/m³)', 'Ozone (µg/m³)']), false) AS accepted FROM export_files)
SELECT r.source_file, r.row_no, r.ts_text AS raw_timestamp,
       CASE WHEN NOT coalesce(f.accepted, false) THEN 'unsupported_headers' ELSE 'bad_timestamp' END AS reason
FROM export_rows r LEFT JOIN f USING (source_file)
WHERE NOT coalesce(f.accepted, false) OR (CASE WHEN regexp_full_match(trim(r.ts_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})')
            THEN try_strptime(trim(r.ts_text), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S']) END) IS NULL
