-- Each truck's seconds below, within and above the range for chilled goods.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
),
steps AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp, reading_id) - timestamp AS step
    FROM points
)
SELECT device_id,
       sum(if(step <= 60 AND temp_c <= 2, step, 0))::BIGINT AS cold_seconds,
       sum(if(step <= 60 AND temp_c > 2 AND temp_c <= 8, step, 0))::BIGINT AS in_range_seconds,
       sum(if(step <= 60 AND temp_c > 8, step, 0))::BIGINT AS warm_seconds,
       sum(if(step > 60, step, 0))::BIGINT AS unobserved_seconds,
       sum(if(step <= 60 AND temp_c > 8, (temp_c - 8) * step / 60, 0)) AS degree_minutes
FROM steps
GROUP BY device_id
