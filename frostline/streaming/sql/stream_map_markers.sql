-- One marker per located truck.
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
fixes AS (
    SELECT * FROM positions
    WHERE device_id IS NOT NULL AND logged_us IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
latest_fix AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY logged_us DESC, latitude DESC, longitude DESC) = 1
),
latest_reading AS (
    SELECT device_id, reading_id,
           if(ml_shock_prediction IN ('true', 'TRUE', '1') OR ml_spoilage_risk IN ('true', 'TRUE', '1'), 'red', 'green')
               AS marker_color
    FROM telemetry
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, reading_id DESC) = 1
)
SELECT device_id, make_timestamp(logged_us) AS logged_at, latitude, longitude, reading_id, marker_color
FROM latest_fix LEFT JOIN latest_reading USING (device_id)
