-- Each rough cell with the zone that it is connected to.
WITH RECURSIVE located AS (
    SELECT *, floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon
    FROM telemetry
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
rough AS (
    SELECT [cell_lat, cell_lon] AS cell, count(*) AS readings,
           count(*) FILTER (ml_shock_prediction IN ('true', 'TRUE', '1')) AS shocks
    FROM located
    GROUP BY cell_lat, cell_lon
    HAVING 2 * count(*) FILTER (ml_road_surface IN ('Bumpy', 'Severe')) > count(*)
),
touching AS (
    SELECT cell, [cell[1] + side // 3 - 1, cell[2] + side % 3 - 1]::INT[] AS neighbour
    FROM (SELECT cell, unnest(range(9)) AS side FROM rough)
    WHERE neighbour IN (SELECT cell FROM rough)
),
reached(cell, origin) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE origin < neighbour
),
zoned AS (SELECT cell, min(origin) AS smallest FROM reached GROUP BY cell)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, smallest[1] AS zone_lat, smallest[2] AS zone_lon,
       count(*) OVER whole AS zone_cells, (sum(readings) OVER whole)::BIGINT AS zone_readings,
       (sum(shocks) OVER whole)::BIGINT AS zone_shocks, zone_shocks > 10 AS reroute
FROM rough JOIN zoned USING (cell)
WINDOW whole AS (PARTITION BY smallest)
