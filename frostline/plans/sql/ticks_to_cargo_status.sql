-- Each truck's cargo status by the ticks that its firmware publishes, and the alerts in the others.
WITH RECURSIVE ticks AS (
    SELECT DISTINCT run_id, uptime_ms, device_id, temp_c,
           coalesce(accel_z, 'inf') > 16.13599729537964e0
               OR (accel_z <= 2.6046788692474365e0 AND coalesce(accel_x, 'inf') > 17.2159423828125e0) AS shock
    FROM sensor_ticks
),
published(run_id, uptime_ms) AS (
    SELECT run_id, min(uptime_ms) FROM ticks WHERE uptime_ms >= 10000 GROUP BY run_id
    UNION ALL
    SELECT run_id, min(ticks.uptime_ms) FROM published JOIN ticks USING (run_id)
    WHERE ticks.uptime_ms >= published.uptime_ms + 10000
    GROUP BY run_id
),
marked AS (
    SELECT ticks.*, published.run_id IS NOT NULL AS sent FROM ticks LEFT JOIN published USING (run_id, uptime_ms)
)
SELECT device_id, count(*) FILTER (sent) AS reading_count, count(*) FILTER (sent AND shock) AS total_shocks,
       max(if(isfinite(temp_c), round(temp_c * 100) / 100, 0)) FILTER (sent) AS max_temp,
       CASE WHEN max_temp > 8 OR total_shocks > 0 THEN 'SPOILED' WHEN reading_count > 0 THEN 'SAFE' END AS status,
       count(*) FILTER (NOT sent AND shock) AS unsent_shocks,
       count(*) FILTER (NOT sent AND isfinite(temp_c) AND temp_c > 8) AS unsent_breaches
FROM marked
GROUP BY device_id
