-- Each alert with its truck's latest fix at that time.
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
one_per_instant AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (PARTITION BY device_id, logged_us ORDER BY latitude DESC, longitude DESC) = 1
),
alerts AS (
    SELECT reading_id, device_id, timestamp FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
      AND (ml_shock_prediction IN ('true', 'TRUE', '1') OR ml_spoilage_risk IN ('true', 'TRUE', '1'))
)
SELECT reading_id, alerts.device_id, timestamp, make_timestamp(logged_us) AS logged_at, latitude, longitude,
       (timestamp * 1000000 - logged_us) / 1e6 AS fix_age
FROM alerts ASOF LEFT JOIN one_per_instant AS fix
  ON alerts.device_id = fix.device_id AND alerts.timestamp * 1000000 >= fix.logged_us
