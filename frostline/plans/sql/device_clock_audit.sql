-- Offsets from each truck's clock to the arrival times.
WITH arrivals AS (
    SELECT device_id, reading_id, timestamp,
           CASE WHEN regexp_full_match(
                   ingested_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
               THEN epoch_us(TRY_CAST(regexp_replace(ingested_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))
           END AS ingested_us
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
),
offsets AS (
    SELECT device_id, (ingested_us - timestamp * 1000000) / 1e6 AS delay,
           timestamp < max(timestamp) OVER (PARTITION BY device_id ORDER BY ingested_us, reading_id) AS is_late
    FROM arrivals
    WHERE ingested_us IS NOT NULL
)
SELECT device_id, count(*) AS reading_count, min(delay) AS min_offset,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_offset, max(delay) AS max_offset,
       count(*) FILTER (is_late) AS out_of_order
FROM offsets
GROUP BY device_id
