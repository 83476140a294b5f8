-- The five minutes before and after every shock.
WITH readings AS (
    SELECT reading_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
           coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
)
SELECT shock.reading_id, shock.device_id, shock.timestamp,
       count(near.temp_c) FILTER (near.timestamp < shock.timestamp) AS readings_before,
       count(near.temp_c) FILTER (near.timestamp > shock.timestamp) AS readings_after,
       max(near.temp_c) FILTER (near.timestamp < shock.timestamp) AS max_temp_before,
       max(near.temp_c) FILTER (near.timestamp > shock.timestamp) AS max_temp_after,
       coalesce(max_temp_before <= 8 AND max_temp_after > 8, false) AS new_breach
FROM readings AS shock
JOIN readings AS near
  ON near.device_id = shock.device_id AND near.timestamp BETWEEN shock.timestamp - 300 AND shock.timestamp + 300
WHERE shock.is_shock
GROUP BY shock.reading_id, shock.device_id, shock.timestamp
