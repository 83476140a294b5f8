-- The greatest difference between the distributions of training and live values, per model and feature.
WITH inputs AS (
    SELECT * FROM (VALUES ('model_shock'), ('model_road')) m(model_name),
        (VALUES ('accel_x'), ('accel_y'), ('accel_z')) f(feature)
    UNION ALL VALUES ('model_spoilage', 'temp_c'), ('model_spoilage', 'humidity')
),
samples AS (
    SELECT 'model_shock' AS model_name, * FROM shock_samples
    WHERE target_shock IN (0, 1) AND isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z)
    UNION ALL BY NAME
    SELECT 'model_road' AS model_name, * FROM road_samples
    WHERE target_road IN (0, 1, 2) AND isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z)
    UNION ALL BY NAME
    SELECT 'model_spoilage' AS model_name, * FROM spoilage_samples
    WHERE target_spoilage IN (0, 1) AND isfinite(temp_c) AND isfinite(humidity)
),
ticks AS (SELECT DISTINCT * FROM sensor_ticks),
points AS (
    SELECT model_name, feature, v, 1 AS train, 0 AS live
    FROM samples UNPIVOT (v FOR feature IN (accel_x, accel_y, accel_z, temp_c, humidity))
    UNION ALL
    SELECT model_name, feature, v, 0, 1
    FROM (FROM ticks UNPIVOT (v FOR feature IN (accel_x, accel_y, accel_z, temp_c, humidity)))
    JOIN inputs USING (feature)
    WHERE isfinite(v)
),
steps AS (
    SELECT *,
           sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
               - sum(live) OVER up_to / nullif(sum(live) OVER whole, 0) AS gap,
           v < min(if(train = 1, v, NULL)) OVER whole OR v > max(if(train = 1, v, NULL)) OVER whole AS outside
    FROM points
    WINDOW whole AS (PARTITION BY model_name, feature), up_to AS (PARTITION BY model_name, feature ORDER BY v)
)
SELECT model_name, feature, count(*) FILTER (train = 1) AS train_count, count(*) FILTER (live = 1) AS live_count,
       max(abs(gap)) AS distance, if(distance IS NULL, NULL, count(*) FILTER (outside)) AS outside_count
FROM inputs LEFT JOIN steps USING (model_name, feature)
GROUP BY model_name, feature
