-- The ids in the report that are no truck of their own.
WITH devices AS (
    SELECT device_id,
           count(*) AS reading_count,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
),
classified AS (
    SELECT *,
           CASE WHEN device_id IN ('device_id', 'timestamp') THEN 'header'
                WHEN regexp_full_match(device_id, '\d{10}') THEN 'shifted_row'
                WHEN lower(trim(device_id, ' ')) IN ('unknown', '') THEN 'placeholder'
                ELSE 'other_spelling' END AS problem
    FROM devices
)
SELECT device_id, problem,
       first_value(if(problem = 'other_spelling', device_id, NULL)) OVER (
           PARTITION BY lower(trim(device_id, ' '))
           ORDER BY problem <> 'other_spelling', reading_count DESC, device_id) AS belongs_to,
       reading_count, if(breaches + shocks > 0, 5e4, 0e0) AS financial_loss
FROM classified
QUALIFY belongs_to IS DISTINCT FROM device_id
