-- The deployed trees against the labelled samples.
WITH predictions AS (
    SELECT 'model_shock' AS model_name, target,
           (z > 16.13599729537964e0 OR (z <= 2.6046788692474365e0 AND x > 17.2159423828125e0))::INT AS predicted
    FROM (SELECT target_shock AS target, accel_x AS x, accel_y AS y, accel_z AS z FROM shock_samples)
    WHERE target IN (0, 1) AND isfinite(x) AND isfinite(y) AND isfinite(z)
    UNION ALL
    SELECT 'model_road', target,
           CASE WHEN x <= -2.7918328046798706e0 OR x > 3.5448191165924072e0
                     OR (x <= -0.4770527631044388e0 AND z <= 5.347089529037476e0) THEN 2
                WHEN x > -0.4770527631044388e0 AND x <= 0.443628191947937e0 AND y <= 0.6234141290187836e0 THEN 0
                ELSE 1 END
    FROM (SELECT target_road AS target, accel_x AS x, accel_y AS y, accel_z AS z FROM road_samples)
    WHERE target IN (0, 1, 2) AND isfinite(x) AND isfinite(y) AND isfinite(z)
    UNION ALL
    SELECT 'model_spoilage', target,
           if(t > 2.0002716779708862e0 AND t <= 8.00121283531189e0 AND h <= 75.0494270324707e0, 0, 1)
    FROM (SELECT target_spoilage AS target, temp_c AS t, humidity AS h FROM spoilage_samples)
    WHERE target IN (0, 1) AND isfinite(t) AND isfinite(h)
),
accuracies AS (SELECT model_name, avg((target = predicted)::INT) AS accuracy FROM predictions GROUP BY model_name)
SELECT model_name, target, predicted, count(*) AS sample_count, accuracy
FROM predictions JOIN accuracies USING (model_name)
GROUP BY model_name, target, predicted, accuracy
