-- The shock tree on every tick.
WITH ticks AS (
    -- Null and NaN exceed every threshold.
    SELECT DISTINCT *,
           coalesce(accel_x, 'NaN'::DOUBLE) AS x,
           coalesce(accel_z, 'NaN'::DOUBLE) AS z
    FROM sensor_ticks
),
scored AS (
    SELECT *,
           CASE WHEN z > 16.13599729537964e0 THEN 1e0
                WHEN z > 2.6046788692474365e0 THEN 0e0
                WHEN x > 17.2159423828125e0 THEN 1e0
                ELSE 5 / 7 END AS p_shock
    FROM ticks
)
SELECT run_id, uptime_ms, device_id, 1 - p_shock AS p_no_shock, p_shock, p_shock > 0.85 AS is_shock
FROM scored
