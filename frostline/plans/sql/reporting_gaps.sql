-- Silences of more than a minute.
WITH moments AS (
    SELECT device_id, timestamp, max(temp_c) FILTER (isfinite(temp_c)) AS max_temp
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
    GROUP BY device_id, timestamp
)
SELECT device_id, timestamp AS gap_start, lead(timestamp) OVER track AS gap_end, gap_end - gap_start AS gap_seconds,
       ceil(gap_seconds / 10)::BIGINT - 1 AS missed_reports,
       max_temp AS temp_before, lead(max_temp) OVER track AS temp_after
FROM moments
WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
QUALIFY gap_seconds > 60
