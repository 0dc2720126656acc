-- One row per listed device of the 2026-05-02 snapshots, NULL or empty lists as one row of NULLs.
WITH r AS (SELECT * FROM cpe_device_events WHERE received_date = DATE '2026-05-02')
SELECT device.accountSourceId AS accountSourceId, device.deviceSourceId AS deviceSourceId,
  d.mac, d.deviceType, d.deviceModel, d.interfaceName, d.streamingDevice, d.brand, received_date
FROM (SELECT device, received_date, unnest(deviceData) AS d FROM r WHERE len(deviceData) > 0)
UNION ALL
SELECT device.accountSourceId, device.deviceSourceId, NULL, NULL, NULL, NULL, NULL, NULL, received_date
FROM r WHERE deviceData IS NULL OR len(deviceData) = 0
