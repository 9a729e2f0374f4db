SELECT s.station_name, CAST(year(d.summary_date) AS INTEGER) AS year,
       CAST(count(d.avg_pm25) AS BIGINT) AS summary_days,
       CAST(count(*) FILTER (WHERE d.avg_pm25 > 60) AS BIGINT) AS exceed_days,
       CASE WHEN count(d.avg_pm25) = 0 THEN NULL
            ELSE round_even(100.0 * count(*) FILTER (WHERE d.avg_pm25 > 60) / count(d.avg_pm25) * 10, 0) / 10 END AS exceed_pct
FROM stored_daily d JOIN stored_stations s USING (station_id)
GROUP BY 1, 2
