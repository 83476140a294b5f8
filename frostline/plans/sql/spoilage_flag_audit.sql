-- Reported spoilage flags against the firmware's rule, per truck.
WITH flags AS (
    SELECT device_id, contains(lower(ml_spoilage_risk), 'true') AS reported,
           NOT (h <= 75.0494270324707e0
               AND ((t > 2.0002716779708862e0 AND t <= 8.00121283531189e0) OR (t > 23.5 AND t < 24.5))) AS replayed
    FROM (SELECT device_id, ml_spoilage_risk, temp_c AS t, humidity AS h FROM telemetry)
    WHERE device_id IS NOT NULL AND ml_spoilage_risk IS NOT NULL AND isfinite(t) AND isfinite(h)
)
SELECT device_id, count(*) AS compared, count(*) FILTER (replayed AND NOT reported) AS missed_alerts,
       count(*) FILTER (reported AND NOT replayed) AS false_alerts, avg((reported = replayed)::INT) AS agreement
FROM flags
GROUP BY device_id
