-- The reading that first spoiled each truck.
WITH readings AS (
    SELECT device_id, reading_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
           coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS is_shock
    FROM telemetry
    WHERE device_id IS NOT NULL
)
SELECT device_id, reading_id, timestamp, temp_c,
       concat_ws(' + ', if(temp_c > 8, 'Temperature Breach', NULL), if(is_shock, 'Shock Event', NULL)) AS cause,
       count(*) OVER (PARTITION BY device_id) AS trigger_count
FROM readings
WHERE temp_c > 8 OR is_shock
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY if(timestamp > 0, timestamp, NULL) NULLS LAST, reading_id) = 1
