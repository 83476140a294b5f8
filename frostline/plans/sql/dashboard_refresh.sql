-- The dashboard's fleet overview.
WITH instants AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                   ingested_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
               THEN epoch_us(TRY_CAST(regexp_replace(ingested_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))
           END AS ingested_us,
           CASE WHEN regexp_full_match(
                   processed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
               THEN epoch_us(TRY_CAST(regexp_replace(processed_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))
           END AS processed_us
    FROM telemetry
),
lagged AS (SELECT *, (processed_us - ingested_us) / 1e6 AS sync_lag FROM instants)
SELECT (SELECT count(*) FROM (SELECT DISTINCT device_id FROM telemetry)) AS active_trucks,
       (SELECT count(*) FROM (SELECT DISTINCT device_id FROM location_log)) AS located_trucks,
       count(*) FILTER (ml_shock_prediction IN ('true', 'TRUE', '1')) AS total_shocks,
       count(*) FILTER (ml_spoilage_risk IN ('true', 'TRUE', '1')) AS total_spoilage,
       avg(sync_lag) AS avg_sync_lag,
       CASE WHEN avg_sync_lag < 15 THEN 'normal' WHEN avg_sync_lag <= 60 THEN 'late'
            WHEN avg_sync_lag > 60 THEN 'over' END
           AS lag_band
FROM lagged
