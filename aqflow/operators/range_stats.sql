SELECT CAST(count(pm25) AS BIGINT) AS records, round_even(avg(pm25) * 100, 0) / 100 AS avg,
       round_even(max(pm25) * 100, 0) / 100 AS max, round_even(min(pm25) * 100, 0) / 100 AS min,
       round_even(quantile_cont(pm25, 0.95) * 100, 0) / 100 AS p95
FROM stored_readings
