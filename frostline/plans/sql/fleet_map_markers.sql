-- Each truck's latest log rows with its latest readings.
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
),
latest_positions AS (
    SELECT * FROM positions
    WHERE device_id IS NOT NULL
    QUALIFY logged_us = max(logged_us) OVER (PARTITION BY device_id)
),
latest_readings AS (
    SELECT device_id, reading_id, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
           if(ml_shock_prediction IN ('true', 'TRUE', '1') OR ml_spoilage_risk IN ('true', 'TRUE', '1'), 'red', 'green')
               AS marker_color
    FROM telemetry
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY device_id)
)
SELECT device_id, make_timestamp(logged_us) AS logged_at, latitude, longitude, reading_id, temp_c, marker_color
FROM latest_positions LEFT JOIN latest_readings USING (device_id)
