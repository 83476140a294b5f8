-- The typed columns of the archive.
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
SELECT reading_id, device_id, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock,
       coalesce(contains(lower(ml_spoilage_risk), 'true'), false) AS is_spoil,
       coalesce(ml_shock_prediction IN ('true', 'TRUE', '1'), false) AS dashboard_shock,
       coalesce(ml_spoilage_risk IN ('true', 'TRUE', '1'), false) AS dashboard_spoil,
       make_timestamp(if(timestamp BETWEEN 1 AND 4102444800, timestamp, NULL) * 1000000) AS event_time,
       make_timestamp(ingested_us) AS ingested_time, make_timestamp(processed_us) AS processed_time, sync_lag,
       CASE WHEN sync_lag < 15 THEN 'normal' WHEN sync_lag <= 60 THEN 'late' WHEN sync_lag > 60 THEN 'over' END
           AS lag_band
FROM lagged
