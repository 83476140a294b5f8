-- The dashboard's stat boxes, latest alerts, road counts, actions and lag gauge in one row.
WITH instants AS (
    SELECT *,
           list_transform([ingested_at, processed_at], lambda t: CASE
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
               THEN epoch_us(TRY_CAST(regexp_replace(t, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))
           END) AS us,
           ml_shock_prediction IN ('true', 'TRUE', '1') AS shock, ml_spoilage_risk IN ('true', 'TRUE', '1') AS spoil
    FROM telemetry
)
SELECT count(*) AS reading_count, (SELECT count(*) FROM (SELECT DISTINCT device_id FROM telemetry)) AS active_trucks,
       count(*) FILTER (shock) AS total_shocks, count(*) FILTER (spoil) AS total_spoilage,
       coalesce((list(reading_id ORDER BY timestamp DESC NULLS LAST, reading_id) FILTER (shock OR spoil))[:10], [])
           AS latest_alerts,
       count(*) FILTER (ml_road_surface = 'Smooth') AS smooth_count,
       count(*) FILTER (ml_road_surface = 'Bumpy') AS bumpy_count,
       count(*) FILTER (ml_road_surface = 'Severe') AS severe_count,
       5e4 * total_spoilage AS financial_loss, if(total_shocks > 10, 'REROUTE', 'NOMINAL') AS route_action,
       avg((us[2] - us[1]) / 1e6) AS avg_sync_lag,
       CASE WHEN avg_sync_lag < 15 THEN 'normal' WHEN avg_sync_lag <= 60 THEN 'late'
            WHEN avg_sync_lag > 60 THEN 'over' END AS lag_band
FROM instants
