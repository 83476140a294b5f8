-- Each truck's trips, cut at silences of more than ten minutes.
WITH readings AS (
    SELECT reading_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
           coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444800
),
steps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS step FROM readings
),
trips AS (SELECT *, count(*) FILTER (step > 600) OVER (PARTITION BY device_id ORDER BY timestamp) AS trip FROM steps)
SELECT device_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS reading_count,
       max(temp_c) AS max_temp, count(*) FILTER (is_shock) AS total_shocks,
       if(max_temp > 8 OR total_shocks > 0, 'SPOILED', 'SAFE') AS status,
       if(status = 'SPOILED', 5e4, 0e0) AS financial_loss
FROM trips
GROUP BY device_id, trip
