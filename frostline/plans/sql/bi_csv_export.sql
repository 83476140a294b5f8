-- What each exported table must hold.
WITH counts AS (
    SELECT count(*) AS all_rows, count(DISTINCT device_id) AS devices, count(*) - count(device_id) AS unnamed,
           count(device_id) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
)
SELECT 'telemetry' AS table_name, all_rows AS row_count, devices AS device_count, unnamed AS null_device_rows,
       shocks AS shock_total
FROM counts
UNION ALL SELECT 'device_statistics', devices, devices, 0, shocks FROM counts
UNION ALL SELECT 'spoilage_results', devices, devices, 0, shocks FROM counts
