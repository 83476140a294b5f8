-- The report's map.
WITH devices AS (
    SELECT device_id,
           count(*) AS reading_count,
           coalesce(avg(temp_c) FILTER (isfinite(temp_c)), 0) AS avg_temp,
           coalesce(avg(latitude) FILTER (isfinite(latitude)), 0) AS avg_latitude,
           coalesce(avg(longitude) FILTER (isfinite(longitude)), 0) AS avg_longitude,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT device_id, avg_latitude, avg_longitude, reading_count, avg_temp,
       if(breaches + shocks > 0, 'SPOILED', 'SAFE') AS status,
       if(breaches + shocks > 0, 5e4, 0e0) AS financial_loss,
       CASE WHEN breaches + shocks > 0 THEN '#E74C3C' WHEN avg_temp > 6 THEN '#F39C12' ELSE '#27AE60' END AS map_color
FROM devices
