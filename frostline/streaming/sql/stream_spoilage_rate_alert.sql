-- The share of spoiled trucks after each archive batch, against a threshold of 25%.
WITH marked AS (
    SELECT processed_at, device_id,
           if((isfinite(temp_c) AND temp_c > 8) OR contains(lower(ml_shock_prediction), 'true'), device_id, NULL)
               AS spoiled
    FROM telemetry
),
counts AS (
    SELECT DISTINCT processed_at,
           count(DISTINCT device_id) OVER (ORDER BY processed_at) AS device_count,
           count(DISTINCT spoiled) OVER (ORDER BY processed_at) AS spoiled_count
    FROM marked
)
SELECT *, if(device_count = 0, 0e0, 1e2 * spoiled_count / device_count) AS spoilage_rate_pct,
       100 * spoiled_count > 25 * device_count AS above,
       above AND NOT lag(above, 1, false) OVER (ORDER BY processed_at) AS alert
FROM counts
