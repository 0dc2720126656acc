-- Labels of each client from the latest snapshot up to its lookup date that lists it.
WITH e AS (
  SELECT received_date, unnest(deviceData) AS d FROM cpe_device_events
), days AS (
  SELECT replace(upper(trim(d.mac)), '-', ':') AS mac, received_date, max(d.deviceType) AS deviceType,
    max(d.deviceModel) AS deviceModel, max(d.streamingDevice) AS streamingDevice, max(d.brand) AS brand
  FROM e GROUP BY ALL
), lists AS (
  SELECT received_hour, unnest([RAWATTRIBUTES."2GclientMac_split", RAWATTRIBUTES."5GclientMac_split", RAWATTRIBUTES."6GclientMac_split"]) AS macs
  FROM gateway_reports
), clients AS (
  SELECT DISTINCT (received_hour + INTERVAL 4 HOURS)::date AS run_date, replace(upper(trim(m)), '-', ':') AS clientMac
  FROM (SELECT received_hour, unnest(string_split(macs, ',')) AS m FROM lists) WHERE trim(m) <> ''
)
SELECT c.run_date, c.clientMac, s.received_date AS snapshot_date, s.deviceType, s.deviceModel, s.streamingDevice, s.brand
FROM clients c ASOF LEFT JOIN days s ON c.clientMac = s.mac AND c.run_date - 3 >= s.received_date
