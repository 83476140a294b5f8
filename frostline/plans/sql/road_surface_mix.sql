-- Readings per road label.
SELECT ml_road_surface, count(*) AS reading_count, count(*) / (SELECT count(*) FROM telemetry) AS share
FROM telemetry
GROUP BY ml_road_surface
