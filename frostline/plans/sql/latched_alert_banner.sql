-- The display's state after every tick.
WITH ticks AS (
    -- Null and NaN exceed every threshold.
    SELECT DISTINCT *,
           coalesce(accel_x, 'NaN'::DOUBLE) AS x,
           coalesce(accel_z, 'NaN'::DOUBLE) AS z,
           coalesce(temp_c, 'NaN'::DOUBLE) AS t,
           coalesce(humidity, 'NaN'::DOUBLE) AS h
    FROM sensor_ticks
),
scored AS (
    SELECT run_id, uptime_ms, device_id,
           (z > 16.13599729537964e0 OR (z <= 2.6046788692474365e0 AND x > 17.2159423828125e0)) AS is_shock,
           NOT (h <= 75.0494270324707e0
               AND ((t > 2.0002716779708862e0 AND t <= 8.00121283531189e0) OR (t > 23.5 AND t < 24.5))) AS is_spoil
    FROM ticks
),
cleared AS (
    SELECT *,
           count(*) FILTER (NOT is_shock AND (uptime_ms % 5000 + 5000) % 5000 < 100)
               OVER (PARTITION BY run_id ORDER BY uptime_ms) AS clearings
    FROM scored
)
SELECT run_id, uptime_ms, device_id, is_shock, is_spoil,
       bool_or(is_shock) OVER (PARTITION BY run_id, clearings ORDER BY uptime_ms) AS latched,
       CASE WHEN latched THEN 'SHOCK' WHEN is_spoil THEN 'SPOIL' ELSE 'OK' END AS banner
FROM cleared
