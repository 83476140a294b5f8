-- Every truck's temperature points in time order.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
)
SELECT reading_id, device_id, row_number() OVER (PARTITION BY device_id ORDER BY timestamp, reading_id) AS point_no,
       make_timestamp(timestamp * 1000000) AS event_time, temp_c, temp_c > 8 AS breach, 8 - temp_c AS headroom
FROM points
