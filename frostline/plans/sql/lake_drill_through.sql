-- The readings of the truck with most rows, numbered in time order.
SELECT reading_id, device_id, row_number() OVER (ORDER BY timestamp NULLS LAST, reading_id) AS point_no, timestamp,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c, coalesce(isfinite(temp_c) AND temp_c > 8, false) AS breach,
       coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock, ml_road_surface
FROM telemetry
WHERE device_id = (
    SELECT device_id FROM telemetry WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, device_id LIMIT 1
)
