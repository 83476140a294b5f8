-- Motion features and state of every tick.
WITH features AS (
    SELECT run_id, uptime_ms, device_id,
           if(measured, sqrt(accel_x * accel_x + accel_y * accel_y + accel_z * accel_z), NULL) AS net_accel,
           if(measured, abs(accel_z - 9.8e0), NULL) AS vertical_g,
           if(measured, sqrt(accel_x * accel_x + accel_y * accel_y), NULL) AS lateral_g
    FROM (
        SELECT DISTINCT *, isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z) AS measured FROM sensor_ticks
    )
),
states AS (
    SELECT *,
           CASE WHEN net_accel IS NULL THEN NULL
                WHEN net_accel < 10.3e0 AND vertical_g < 0.3e0 THEN 0
                WHEN vertical_g > 10 OR net_accel > 20 THEN 3
                WHEN vertical_g > 2 OR lateral_g > 1.5 THEN 2
                ELSE 1 END AS ml_state
    FROM features
)
SELECT *,
       ['STATIC', 'DRIVING', 'VIBRATION', 'SHOCK'][ml_state + 1] AS ml_label,
       ['Truck Parked', 'Normal Motion', 'Road Bumps', 'Critical Impact'][ml_state + 1] AS ml_reason,
       ml_state = 3 AS shock_event
FROM states
