-- The first row of each truck and clock time.
WITH keyed AS (
    SELECT reading_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c, ingested_at,
           if(device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800, NULL, reading_id) AS own_key
    FROM telemetry
)
SELECT reading_id, device_id, timestamp, temp_c, ingested_at,
       count(*) OVER reading AS copies, count(DISTINCT temp_c) OVER reading > 1 AS conflicting
FROM keyed
WINDOW reading AS (PARTITION BY device_id, timestamp, own_key)
QUALIFY reading_id = min(reading_id) OVER reading
