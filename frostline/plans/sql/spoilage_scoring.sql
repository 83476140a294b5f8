-- The spoilage tree on every tick, with and without the bench calibration.
WITH ticks AS (
    -- Null and NaN exceed every threshold.
    SELECT DISTINCT *,
           coalesce(temp_c, 'NaN'::DOUBLE) AS t,
           coalesce(humidity, 'NaN'::DOUBLE) AS h
    FROM sensor_ticks
),
scored AS (
    SELECT *,
           NOT (h <= 75.0494270324707e0
               AND ((t > 2.0002716779708862e0 AND t <= 8.00121283531189e0) OR (t > 23.5 AND t < 24.5))) AS is_spoil
    FROM ticks
)
SELECT run_id, uptime_ms, device_id,
       CASE WHEN t > 23.5 AND t < 24.5 THEN 5e0 WHEN isfinite(t) THEN t END AS calibrated_temp,
       if(is_spoil, 0e0, 1e0) AS p_safe, if(is_spoil, 1e0, 0e0) AS p_spoil, is_spoil,
       NOT (t > 2.0002716779708862e0 AND t <= 8.00121283531189e0 AND h <= 75.0494270324707e0) AS is_spoil_uncalibrated
FROM scored
