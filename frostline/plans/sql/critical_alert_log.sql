-- The fleet's ten most recent alerts.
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
SELECT (row_number() OVER (ORDER BY timestamp DESC NULLS LAST, reading_id))::INT AS alert_no,
       reading_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c, ml_road_surface,
       sync_lag AS sync_delay
FROM lagged
WHERE ml_shock_prediction IN ('true', 'TRUE', '1') OR ml_spoilage_risk IN ('true', 'TRUE', '1')
QUALIFY alert_no <= 10
