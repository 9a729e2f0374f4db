WITH names AS (
  SELECT source_file, stem,
         coalesce(nullif(regexp_extract(stem, '(?:^|_)(site_[0-9]+)(?:_|$)', 1), ''), 'unknown') AS site_token
  FROM (SELECT source_file, regexp_replace(source_file, '\.[^.]*$', '') AS stem FROM export_files)
), named AS (
  SELECT n.source_file, n.site_token, r.site_token IS NOT NULL AS registered,
         CASE WHEN r.site_token IS NOT NULL THEN trim(regexp_replace(r.display_name, '\s+', ' ', 'g'))
              ELSE trim(regexp_replace(replace(replace(
                     CASE WHEN n.site_token = 'unknown' THEN n.stem
                          ELSE regexp_replace(n.stem, '^.*' || n.site_token || '_', '') END,
                     '_Amberfield', ''), '_', ' '), '\s+', ' ', 'g')) END AS station_name,
         CASE WHEN r.site_token IS NOT NULL THEN r.city ELSE 'Amberfield' END AS city,
         CASE WHEN r.site_token IS NOT NULL THEN r.state ELSE 'Westmark' END AS state
  FROM names n LEFT JOIN site_registry r ON r.site_token = n.site_token
)
SELECT source_file, site_token, station_name, city, state, registered FROM named
