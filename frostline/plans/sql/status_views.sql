-- The report's measures under its saved filters.
WITH devices AS (
    SELECT device_id,
           count(*) AS reading_count,
           coalesce(var_samp(temp_c) FILTER (isfinite(temp_c)), 0) AS temp_variance,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT view_name,
       count(device_id) AS device_count,
       count(*) FILTER (breaches + shocks > 0) AS spoiled_count,
       coalesce(sum(reading_count), 0)::BIGINT AS reading_count,
       5e4 * spoiled_count AS total_financial_risk,
       if(device_count = 0, 0e0, 1e2 * spoiled_count / device_count) AS spoilage_rate_pct,
       avg(temp_variance) AS avg_temp_variance
FROM (VALUES ('All Trucks', true), ('All Trucks', false), ('Spoiled Only', true), ('Safe Only', false))
     AS saved(view_name, spoiled)
LEFT JOIN devices ON spoiled = (breaches + shocks > 0)
GROUP BY view_name
