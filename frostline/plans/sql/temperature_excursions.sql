-- The spells above 8 °C.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
),
numbered AS (
    SELECT *, row_number() OVER track AS place, lead(timestamp) OVER track AS next_ts
    FROM points
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp, reading_id)
),
warm AS (
    SELECT *, place - row_number() OVER (PARTITION BY device_id ORDER BY place) AS spell FROM numbered WHERE temp_c > 8
)
SELECT device_id, first(reading_id ORDER BY place) AS first_reading_id, min(timestamp) AS start_ts,
       max(timestamp) AS end_ts, last(next_ts ORDER BY place) AS recovered_ts, count(*) AS reading_count,
       max(temp_c) AS peak_temp
FROM warm
GROUP BY device_id, spell
