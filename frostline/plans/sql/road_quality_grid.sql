-- Road labels and shocks per grid cell.
WITH located AS (
    SELECT *, floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon
    FROM telemetry
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
)
SELECT cell_lat, cell_lon, count(*) AS reading_count, count(DISTINCT device_id) AS device_count,
       count(*) FILTER (ml_road_surface = 'Smooth') AS smooth_count,
       count(*) FILTER (ml_road_surface = 'Bumpy') AS bumpy_count,
       count(*) FILTER (ml_road_surface = 'Severe') AS severe_count,
       count(*) FILTER (ml_shock_prediction IN ('true', 'TRUE', '1')) AS shock_count,
       shock_count > 10 AS reroute
FROM located
GROUP BY cell_lat, cell_lon
