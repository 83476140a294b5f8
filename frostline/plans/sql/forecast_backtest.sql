-- Errors over each truck's last twelve hours of a trend and a mean fitted to the time before.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
),
cut AS (SELECT *, max(timestamp) OVER (PARTITION BY device_id) - 43200 AS cutoff_ts FROM points),
lines AS (
    SELECT device_id, count(*) AS train_count, avg(temp_c) AS mean_temp,
           regr_intercept(temp_c, timestamp - cutoff_ts) AS at_cutoff,
           regr_slope(temp_c, timestamp - cutoff_ts) AS slope
    FROM cut
    WHERE timestamp <= cutoff_ts
    GROUP BY device_id
    HAVING count(DISTINCT timestamp) >= 3
)
SELECT device_id, cutoff_ts, train_count, count(*) AS test_count,
       avg(abs(temp_c - at_cutoff - slope * (timestamp - cutoff_ts))) AS trend_mae,
       avg(abs(temp_c - mean_temp)) AS baseline_mae
FROM cut JOIN lines USING (device_id)
WHERE timestamp > cutoff_ts
GROUP BY device_id, cutoff_ts, train_count
