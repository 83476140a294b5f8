-- Missing values and the longest flat run of each truck.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
),
runs AS (
    SELECT device_id, temp_c,
           row_number() OVER (PARTITION BY device_id ORDER BY timestamp, reading_id)
           - row_number() OVER (PARTITION BY device_id, temp_c ORDER BY timestamp, reading_id) AS run
    FROM points
),
longest AS (
    SELECT device_id, max(run_length) AS run_length
    FROM (SELECT device_id, count(*) AS run_length FROM runs GROUP BY device_id, temp_c, run)
    GROUP BY device_id
)
SELECT device_id, count(*) AS reading_count,
       count(*) - count(*) FILTER (isfinite(temp_c)) AS missing_temp,
       count(*) - count(*) FILTER (isfinite(humidity)) AS missing_humidity,
       count(*) - count(*) FILTER (
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
       ) AS no_fix,
       count(*) - count(*) FILTER (timestamp BETWEEN 1 AND 4102444800) AS no_clock,
       coalesce(max(run_length), 0) AS longest_flat_run
FROM telemetry LEFT JOIN longest USING (device_id)
WHERE device_id IS NOT NULL
GROUP BY device_id
