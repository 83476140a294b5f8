-- One reading per truck and ten seconds.
WITH readings AS (
    SELECT reading_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
           coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
)
SELECT device_id, timestamp // 10 * 10 AS slot_start, reading_id, timestamp, temp_c,
       count(*) OVER slot AS row_count, max(temp_c) OVER slot AS max_temp, bool_or(is_shock) OVER slot AS any_shock
FROM readings
WINDOW slot AS (PARTITION BY device_id, timestamp // 10)
QUALIFY row_number() OVER (slot ORDER BY timestamp DESC, reading_id DESC) = 1
