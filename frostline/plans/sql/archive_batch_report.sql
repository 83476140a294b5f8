-- Size, lag and spacing of the archive batches.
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
SELECT processed_at, count(*) AS row_count, count(DISTINCT device_id) AS device_count, max(sync_lag) AS max_lag,
       (sum(count(*)) OVER (ORDER BY processed_at))::BIGINT AS rows_so_far,
       (processed_us - lag(processed_us) OVER (ORDER BY processed_at)) / 1e6 AS seconds_since_previous
FROM lagged
GROUP BY processed_at, processed_us
