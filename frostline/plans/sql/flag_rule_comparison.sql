-- How the worker and the dashboard read each flag spelling.
WITH flags AS (
    SELECT 'ml_shock_prediction' AS flag_column, ml_shock_prediction AS raw_value, device_id FROM telemetry
    UNION ALL
    SELECT 'ml_spoilage_risk', ml_spoilage_risk, device_id FROM telemetry
)
SELECT flag_column, raw_value, count(*) AS row_count, count(DISTINCT device_id) AS device_count,
       coalesce(contains(lower(raw_value), 'true'), false) AS worker_flag,
       coalesce(raw_value IN ('true', 'TRUE', '1'), false) AS dashboard_flag,
       worker_flag <> dashboard_flag AS disagree
FROM flags
GROUP BY flag_column, raw_value
