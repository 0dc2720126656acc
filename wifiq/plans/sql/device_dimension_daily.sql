-- Largest label per inventory MAC as written and snapshot date.
WITH e AS (
  SELECT received_date, unnest(deviceData) AS d FROM cpe_device_events WHERE len(deviceData) > 0
  UNION ALL
  SELECT received_date, NULL FROM cpe_device_events WHERE deviceData IS NULL OR len(deviceData) = 0
)
SELECT d.mac AS clientMac, received_date, max(d.deviceType) AS deviceType, max(d.deviceModel) AS deviceModel,
  bool_or(d.streamingDevice) AS streamingDevice, max(d.brand) AS brand
FROM e GROUP BY 1, 2
