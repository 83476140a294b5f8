-- The shocks of each run, grouped by the clearing tick that follows them.
WITH ticks AS (
    -- Null and NaN exceed every threshold.
    SELECT DISTINCT *,
           coalesce(accel_x, 'NaN'::DOUBLE) AS x,
           coalesce(accel_z, 'NaN'::DOUBLE) AS z
    FROM sensor_ticks
),
scored AS (
    SELECT *, (z > 16.13599729537964e0 OR (z <= 2.6046788692474365e0 AND x > 17.2159423828125e0)) AS is_shock FROM ticks
),
closed AS (
    SELECT *,
           min(if(NOT is_shock AND (uptime_ms % 5000 + 5000) % 5000 < 100, uptime_ms, NULL))
               OVER (PARTITION BY run_id ORDER BY uptime_ms DESC) AS cleared_ms
    FROM scored
)
SELECT run_id, min(uptime_ms) AS start_ms, arg_min(device_id, uptime_ms) AS device_id, max(uptime_ms) AS last_shock_ms,
       cleared_ms, count(*) AS shock_ticks
FROM closed
WHERE is_shock
GROUP BY run_id, cleared_ms
