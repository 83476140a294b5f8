-- Every log row at its device's latest time.
WITH positions AS (
    SELECT device_id, if(isfinite(latitude), latitude, NULL) AS latitude,
           if(isfinite(longitude), longitude, NULL) AS longitude,
           CASE WHEN regexp_full_match(timestamp, '\d+') AND TRY_CAST(timestamp AS BIGINT) BETWEEN 1 AND 4102444800
               THEN TRY_CAST(timestamp AS BIGINT) * 1000000
           WHEN regexp_full_match(
                   timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
               THEN epoch_us(TRY_CAST(regexp_replace(timestamp, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))
           END AS logged_us
    FROM location_log
)
SELECT device_id, make_timestamp(logged_us) AS logged_at, latitude, longitude,
       'GPS: ' || if(signbit(latitude), '-', '') || abs(latitude)::VARCHAR::DECIMAL(38, 4)
           || ' | ' || if(signbit(longitude), '-', '') || abs(longitude)::VARCHAR::DECIMAL(38, 4) AS ticker
FROM positions
QUALIFY logged_us = max(logged_us) OVER (PARTITION BY device_id)
ORDER BY device_id NULLS FIRST
