-- The ticks that the firmware publishes, with their scores.
WITH RECURSIVE ticks AS (
    -- Null and NaN exceed every threshold.
    SELECT DISTINCT *,
           coalesce(accel_x, 'NaN'::DOUBLE) AS x,
           coalesce(accel_y, 'NaN'::DOUBLE) AS y,
           coalesce(accel_z, 'NaN'::DOUBLE) AS z,
           coalesce(temp_c, 'NaN'::DOUBLE) AS t,
           coalesce(humidity, 'NaN'::DOUBLE) AS h
    FROM sensor_ticks
),
successors AS (
    SELECT run_id, uptime_ms,
           min(uptime_ms) OVER (
               PARTITION BY run_id ORDER BY uptime_ms RANGE BETWEEN 10000 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ms
    FROM ticks
),
published(run_id, uptime_ms) AS (
    SELECT run_id, min(uptime_ms) FROM ticks WHERE uptime_ms >= 10000 GROUP BY run_id
    UNION ALL
    SELECT run_id, next_ms FROM published JOIN successors USING (run_id, uptime_ms)
)
SELECT run_id, uptime_ms, device_id, 'fleet/telemetry/' || device_id AS topic,
       boot_epoch + uptime_ms // 1000 AS timestamp,
       if(isfinite(t), round(t * 100) / 100, NULL) AS temp_c,
       (z > 16.13599729537964e0 OR (z <= 2.6046788692474365e0 AND x > 17.2159423828125e0))::VARCHAR
           AS ml_shock_prediction,
       CASE WHEN x <= -2.7918328046798706e0 OR x > 3.5448191165924072e0
                 OR (x <= -0.4770527631044388e0 AND z <= 5.347089529037476e0) THEN 'Severe'
            WHEN x > -0.4770527631044388e0 AND x <= 0.443628191947937e0 AND y <= 0.6234141290187836e0 THEN 'Smooth'
            ELSE 'Bumpy' END AS ml_road_surface,
       (NOT (h <= 75.0494270324707e0
           AND ((t > 2.0002716779708862e0 AND t <= 8.00121283531189e0) OR (t > 23.5 AND t < 24.5))))::VARCHAR
           AS ml_spoilage_risk
FROM published JOIN ticks USING (run_id, uptime_ms)
