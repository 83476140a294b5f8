-- The rows of both schemas in one table.
WITH history AS (
    SELECT 'current' AS source, *,
           coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock,
           coalesce(contains(lower(ml_spoilage_risk), 'true'), false) AS is_spoil
    FROM telemetry
    UNION ALL BY NAME
    SELECT 'legacy' AS source, *, coalesce(shock_event, false) AS is_shock FROM legacy_readings
)
SELECT source, device_id, timestamp,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c, if(isfinite(humidity), humidity, NULL) AS humidity,
       if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude,
       ml_road_surface,
       if(isfinite(accel_x), accel_x, NULL) AS accel_x, if(isfinite(accel_y), accel_y, NULL) AS accel_y,
       if(isfinite(accel_z), accel_z, NULL) AS accel_z, is_shock, is_spoil
FROM history
