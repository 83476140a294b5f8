-- Each truck's ten most recent alerts.
SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC NULLS LAST, reading_id))::INT AS alert_no,
       reading_id, timestamp, if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       if(ml_shock_prediction IN ('true', 'TRUE', '1'), 'SHOCK', 'SPOIL') AS kind,
       count(*) OVER (PARTITION BY device_id) AS device_alerts
FROM telemetry
WHERE device_id IS NOT NULL
  AND (ml_shock_prediction IN ('true', 'TRUE', '1') OR ml_spoilage_risk IN ('true', 'TRUE', '1'))
QUALIFY alert_no <= 10
