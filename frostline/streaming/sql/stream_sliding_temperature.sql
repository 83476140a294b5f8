-- Each truck's five-minute periods, one starting every minute.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
)
SELECT device_id, (timestamp // 60 - back) * 60 AS period_start, count(*) AS reading_count,
       avg(temp_c) AS avg_temp, max(temp_c) AS max_temp,
       CASE WHEN max_temp > 8 THEN 'BREACH' WHEN avg_temp - 6 > 1e-9 THEN 'WARNING' ELSE 'OK' END AS level
FROM (SELECT *, unnest(range(5)) AS back FROM points)
GROUP BY device_id, period_start
