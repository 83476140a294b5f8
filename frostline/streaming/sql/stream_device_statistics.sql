-- The main columns of both report tables.
WITH devices AS (
    SELECT device_id,
           count(*) AS reading_count,
           coalesce(avg(temp_c) FILTER (isfinite(temp_c)), 0) AS avg_temp,
           coalesce(var_samp(temp_c) FILTER (isfinite(temp_c)), 0) AS temp_variance,
           max(temp_c) FILTER (isfinite(temp_c)) AS max_temp,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks,
           coalesce(avg(latitude) FILTER (isfinite(latitude)), 0) AS avg_latitude,
           coalesce(avg(longitude) FILTER (isfinite(longitude)), 0) AS avg_longitude,
           max(ingested_at) AS last_seen
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT device_id, reading_count, avg_temp, temp_variance, max_temp, shocks AS shock_events,
       avg_latitude, avg_longitude, last_seen,
       if(breaches + shocks > 0, 'SPOILED', 'SAFE') AS status,
       if(breaches + shocks > 0, 5e4, 0e0) AS financial_loss
FROM devices
