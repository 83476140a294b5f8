-- Each truck's kilometres per UTC day.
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
legs AS (
    SELECT device_id, logged_us,
           pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
             * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2) AS haversine
    FROM (SELECT DISTINCT * FROM fixes)
    WINDOW track AS (PARTITION BY device_id ORDER BY logged_us, latitude, longitude)
)
SELECT device_id, make_timestamp(logged_us)::DATE AS log_date, count(*) AS fix_count,
       sum(km) AS distance_km, max(km) AS longest_leg_km
FROM (SELECT *, 2 * 6378.137e0 * asin(sqrt(least(coalesce(haversine, 0), 1))) AS km FROM legs)
GROUP BY device_id, log_date
