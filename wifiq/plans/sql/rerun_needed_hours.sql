-- Gateway-hours of reports at or before the latest history hour.
WITH c AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, count(*) AS reports FROM gateway_reports
  WHERE received_hour <= (SELECT max(received_hour) FROM client_hour_history)
  GROUP BY ALL
),
h AS (SELECT DISTINCT deviceSourceId, received_hour FROM client_hour_history WHERE deviceSourceId IS NOT NULL)
SELECT c.deviceSourceId, c.received_hour, c.reports, h.deviceSourceId IS NOT NULL AS in_history
FROM c LEFT JOIN h ON c.deviceSourceId = h.deviceSourceId AND c.received_hour = h.received_hour
