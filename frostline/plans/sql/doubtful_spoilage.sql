-- How many of each spoiled truck's breach readings are probe spikes.
WITH devices AS (
    SELECT device_id,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS breaches,
           count(*) FILTER (contains(lower(ml_shock_prediction), 'true')) AS shocks
    FROM telemetry
    WHERE device_id IS NOT NULL
    GROUP BY device_id
),
moments AS (
    SELECT device_id, timestamp, max(temp_c) FILTER (isfinite(temp_c)) AS peak,
           count(*) FILTER (isfinite(temp_c) AND temp_c > 8) AS warm_rows
    FROM telemetry
    WHERE timestamp BETWEEN 1 AND 4102444800
    GROUP BY device_id, timestamp
),
spikes AS (
    SELECT device_id, warm_rows
    FROM moments
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
    QUALIFY timestamp - lag(timestamp) OVER track <= 60 AND lead(timestamp) OVER track - timestamp <= 60
        AND lag(peak) OVER track <= 8 AND lead(peak) OVER track <= 8
        AND peak - lag(peak) OVER track > 10 AND peak - lead(peak) OVER track > 10
)
SELECT device_id, shocks AS total_shocks, breaches AS breach_readings,
       coalesce(sum(warm_rows), 0)::BIGINT AS spike_readings,
       shocks = 0 AND spike_readings = breaches AS doubtful, if(doubtful, 5e4, 0e0) AS loss_in_doubt
FROM devices LEFT JOIN spikes USING (device_id)
WHERE breaches + shocks > 0
GROUP BY device_id, shocks, breaches
