-- Distinct devices per cleaned type in the latest snapshots.
WITH e AS (
  SELECT unnest(deviceData) AS d FROM cpe_device_events
  WHERE received_date = (SELECT max(received_date) FROM cpe_device_events)
)
SELECT CASE WHEN lower(trim(d.deviceType)) IS NULL OR lower(trim(d.deviceType)) = '' THEN 'unknown'
         ELSE lower(trim(d.deviceType)) END AS device_type,
  count(DISTINCT replace(upper(trim(d.mac)), '-', ':')) AS devices, count(*) AS entries
FROM e WHERE d.mac IS NOT NULL GROUP BY 1
