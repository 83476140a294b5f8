-- Whether each truck's cargo is safe or spoiled, why, and the loss.
WITH devices AS (
    SELECT device_id,
           max(temp_c) FILTER (isfinite(temp_c)) AS max_temp,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT device_id, max_temp, shocks AS total_shocks,
       if(breaches + shocks > 0, 'Critical Breach', 'None') AS spoilage_reason,
       if(breaches + shocks > 0, 'SPOILED', 'SAFE') AS status,
       if(breaches + shocks > 0, 5e4, 0e0) AS financial_loss,
       CASE WHEN breaches > 0 AND shocks > 0 THEN 'Temperature Breach + Shock Event'
            WHEN breaches > 0 THEN 'Temperature Breach'
            WHEN shocks > 0 THEN 'Shock Event'
            ELSE 'None' END AS reason_detail,
       breaches + shocks AS spoilage_count
FROM devices
