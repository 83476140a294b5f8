-- The cargo status per truck and UTC day.
WITH readings AS (
    SELECT reading_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
           coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
)
SELECT device_id, make_timestamp(timestamp * 1000000)::DATE AS event_date, count(*) AS reading_count,
       avg(temp_c) AS avg_temp, max(temp_c) AS max_temp, count(*) FILTER (is_shock) AS total_shocks,
       if(max_temp > 8 OR total_shocks > 0, 'SPOILED', 'SAFE') AS status
FROM readings
GROUP BY device_id, event_date
