-- The combinations of the three shock signals on legacy readings.
WITH signals AS (
    SELECT device_id, shock_event AS reported,
           (z > 16.13599729537964e0 OR (z <= 2.6046788692474365e0 AND x > 17.2159423828125e0)) AS by_tree,
           abs(z - 9.8e0) > 10 OR sqrt(x * x + y * y + z * z) > 20 AS by_motion
    FROM (SELECT device_id, shock_event, accel_x AS x, accel_y AS y, accel_z AS z FROM legacy_readings)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
)
SELECT reported, by_tree, by_motion, count(*) AS reading_count, count(DISTINCT device_id) AS device_count,
       count(*) / (SELECT count(*) FROM signals) AS share
FROM signals
GROUP BY reported, by_tree, by_motion
