-- The detail page of the truck with most legacy readings.
SELECT device_id,
       dense_rank() OVER (ORDER BY timestamp NULLS LAST) AS time_rank,
       timestamp,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       coalesce(shock_event, false) AS shock_event,
       if(isfinite(accel_x), accel_x, NULL) AS accel_x,
       if(isfinite(accel_y), accel_y, NULL) AS accel_y,
       if(isfinite(accel_z), accel_z, NULL) AS accel_z,
       coalesce(var_samp(if(isfinite(temp_c), temp_c, NULL)) OVER (), 0) AS truck_temp_variance
FROM legacy_readings
WHERE device_id = (
    SELECT device_id FROM legacy_readings
    WHERE device_id IS NOT NULL
    GROUP BY device_id
    ORDER BY count(*) DESC, device_id
    LIMIT 1
)
