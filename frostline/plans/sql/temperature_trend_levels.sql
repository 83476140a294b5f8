-- Each truck's temperatures by minute, hour and day.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
)
SELECT level_seconds, device_id, timestamp // level_seconds * level_seconds AS bucket_start, count(*) AS reading_count,
       min(temp_c) AS min_temp, avg(temp_c) AS avg_temp, max(temp_c) AS max_temp,
       count(*) FILTER (temp_c > 8) AS breach_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS level_seconds FROM points)
GROUP BY level_seconds, device_id, bucket_start
