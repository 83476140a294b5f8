-- Whether to reroute the fleet, and the loss from spoilage alerts.
SELECT count(*) FILTER (ml_shock_prediction IN ('true', 'TRUE', '1')) AS total_shocks,
       count(*) FILTER (ml_spoilage_risk IN ('true', 'TRUE', '1')) AS total_spoilage,
       5e4 * total_spoilage AS financial_loss,
       if(total_shocks > 10, 'REROUTE', 'NOMINAL') AS route_action,
       if(total_spoilage = 0, 'Zero Thermal Losses.',
          format('ASSET SPOILAGE: -${:,} USD Revenue Loss.', 50000 * total_spoilage)) AS loss_message
FROM telemetry
