-- The lag per hour of arrival.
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
SELECT date_trunc('hour', make_timestamp(ingested_us)) AS hour_start, count(*) AS reading_count,
       avg(sync_lag) AS avg_lag, max(sync_lag) AS max_lag, count(*) FILTER (sync_lag < 15) AS normal_count,
       count(*) FILTER (sync_lag BETWEEN 15 AND 60) AS late_count, count(*) FILTER (sync_lag > 60) AS over_count
FROM lagged
WHERE sync_lag IS NOT NULL
GROUP BY hour_start
