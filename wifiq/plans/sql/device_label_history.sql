-- Versions of each device's labels, from runs of equal snapshots.
WITH e AS (
  SELECT received_date, unnest(deviceData) AS d FROM cpe_device_events
), days AS (
  SELECT replace(upper(trim(d.mac)), '-', ':') AS mac, received_date, max(d.deviceType) AS deviceType,
    max(d.deviceModel) AS deviceModel, max(d.streamingDevice) AS streamingDevice, max(d.brand) AS brand
  FROM e WHERE trim(d.mac) <> '' GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER w AS n, lag([deviceType, deviceModel, streamingDevice::text, brand]) OVER w AS b
  FROM days WINDOW w AS (PARTITION BY mac ORDER BY received_date)
), starts AS (
  SELECT * FROM marked WHERE n = 1 OR b[1] IS DISTINCT FROM deviceType OR b[2] IS DISTINCT FROM deviceModel
    OR b[3] IS DISTINCT FROM streamingDevice::text OR b[4] IS DISTINCT FROM brand
)
SELECT s.mac, s.received_date AS valid_from,
  (SELECT min(t.received_date) - 1 FROM starts t WHERE t.mac = s.mac AND t.received_date > s.received_date) AS valid_to,
  deviceType, deviceModel, streamingDevice, brand
FROM starts s
