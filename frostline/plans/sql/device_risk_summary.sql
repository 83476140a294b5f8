-- The report's device table.
WITH devices AS (
    SELECT device_id,
           coalesce(avg(temp_c) FILTER (isfinite(temp_c)), 0) AS avg_temp,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT device_id,
       if(breaches + shocks > 0, 'SPOILED', 'SAFE') AS status,
       CASE WHEN breaches > 0 AND shocks > 0 THEN 'Temperature Breach + Shock Event'
            WHEN breaches > 0 THEN 'Temperature Breach'
            WHEN shocks > 0 THEN 'Shock Event'
            ELSE 'None' END AS spoilage_reason,
       avg_temp,
       if(breaches + shocks > 0, 5e4, 0e0) AS financial_loss,
       CASE WHEN breaches > 0 AND shocks > 0 THEN 'CRITICAL'
            WHEN breaches + shocks > 0 THEN 'HIGH'
            WHEN avg_temp > 6 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       if(breaches + shocks > 0, '#E74C3C', '#27AE60') AS status_color
FROM devices
