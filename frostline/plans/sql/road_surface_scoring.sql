-- The road tree on every tick.
WITH ticks AS (
    -- Null and NaN exceed every threshold.
    SELECT DISTINCT *,
           coalesce(accel_x, 'NaN'::DOUBLE) AS x,
           coalesce(accel_y, 'NaN'::DOUBLE) AS y,
           coalesce(accel_z, 'NaN'::DOUBLE) AS z
    FROM sensor_ticks
),
scored AS (
    SELECT *,
           CASE WHEN x <= -3.385274648666382e0 THEN [0, 7, 114]
                WHEN x <= -2.7918328046798706e0 THEN [0, 5, 11]
                WHEN x <= -0.4770527631044388e0 THEN if(z <= 5.347089529037476e0, [0, 7, 37], [7, 307, 91])
                WHEN x <= 0.443628191947937e0 THEN if(y <= 0.6234141290187836e0, [1468, 131, 33], [2, 87, 31])
                WHEN x <= 3.5448191165924072e0 THEN [14, 353, 169]
                ELSE [0, 5, 42] END AS leaf
    FROM ticks
)
SELECT run_id, uptime_ms, device_id,
       leaf[1] / list_sum(leaf) AS p_smooth, leaf[2] / list_sum(leaf) AS p_bumpy, leaf[3] / list_sum(leaf) AS p_severe,
       (list_position(leaf, list_max(leaf)) - 1)::INT AS road_class,
       ['Smooth', 'Bumpy', 'Severe'][road_class + 1] AS road_surface
FROM scored
