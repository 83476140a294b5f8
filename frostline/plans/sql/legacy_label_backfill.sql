-- The three deployed trees on every legacy reading.
WITH readings AS (
    SELECT device_id, timestamp, accel_x AS x, accel_y AS y, accel_z AS z, temp_c AS t, humidity AS h,
           isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z) AS moved
    FROM legacy_readings
)
SELECT device_id, timestamp,
       if(moved, (z > 16.13599729537964e0 OR (z <= 2.6046788692474365e0 AND x > 17.2159423828125e0))::VARCHAR, NULL)
           AS ml_shock_prediction,
       if(moved,
          CASE WHEN x <= -2.7918328046798706e0 OR x > 3.5448191165924072e0
                    OR (x <= -0.4770527631044388e0 AND z <= 5.347089529037476e0) THEN 'Severe'
               WHEN x > -0.4770527631044388e0 AND x <= 0.443628191947937e0 AND y <= 0.6234141290187836e0 THEN 'Smooth'
               ELSE 'Bumpy' END,
          NULL) AS ml_road_surface,
       if(isfinite(t) AND isfinite(h),
          (NOT (t > 2.0002716779708862e0 AND t <= 8.00121283531189e0 AND h <= 75.0494270324707e0))::VARCHAR,
          NULL) AS ml_spoilage_risk
FROM readings
