-- The report's loss beside the dashboard's, per device.
SELECT device_id,
       if(device_id IS NOT NULL
          AND bool_or((isfinite(temp_c) AND temp_c > 8) OR contains(lower(ml_shock_prediction), 'true')),
          5e4, 0e0) AS report_loss,
       count(*) FILTER (ml_spoilage_risk IN ('true', 'TRUE', '1')) AS spoilage_alerts,
       5e4 * spoilage_alerts AS dashboard_loss,
       CASE WHEN report_loss > 0 AND dashboard_loss > 0 THEN 'both'
            WHEN report_loss > 0 THEN 'report_only'
            WHEN dashboard_loss > 0 THEN 'dashboard_only'
            ELSE 'neither' END AS seen_by,
       count(*) FILTER (isfinite(temp_c) AND temp_c <= 2) AS cold_readings
FROM telemetry
GROUP BY device_id
