-- What the lake must hold of each device.
SELECT device_id, count(*) AS row_count, count(DISTINCT reading_id) AS distinct_readings,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, max(temp_c) FILTER (isfinite(temp_c)) AS max_temp
FROM telemetry
GROUP BY device_id
