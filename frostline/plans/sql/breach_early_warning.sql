-- Trucks whose trend crosses the limit within twelve hours.
WITH points AS (
    SELECT reading_id, device_id, timestamp, temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
),
lines AS (
    SELECT device_id, last_ts, regr_intercept(temp_c, timestamp - last_ts) AS fit_now,
           regr_slope(temp_c, timestamp - last_ts) AS slope, max(temp_c) > 8 AS breached_before
    FROM (SELECT *, max(timestamp) OVER (PARTITION BY device_id) AS last_ts FROM points)
    GROUP BY device_id, last_ts
    HAVING count(DISTINCT timestamp) >= 3
)
SELECT device_id, last_ts, fit_now, fit_now + 43200 * slope AS fit_12h, 3600 * slope AS slope_per_hour,
       (8 - fit_now) / (3600 * slope) AS hours_to_breach, breached_before
FROM lines
WHERE fit_now <= 8 AND fit_now + 43200 * slope > 8
