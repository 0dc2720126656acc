-- Telemetry client MACs per run date that find an inventory MAC three days earlier.
WITH m AS (
  SELECT CAST(timezone('UTC', received_hour + INTERVAL 4 HOUR) AS DATE) AS run_date, mac FROM (
    SELECT received_hour, unnest(string_split(RAWATTRIBUTES."2GclientMac_split", ',')) AS mac FROM gateway_reports
    UNION ALL SELECT received_hour, unnest(string_split(RAWATTRIBUTES."5GclientMac_split", ',')) FROM gateway_reports
    UNION ALL SELECT received_hour, unnest(string_split(RAWATTRIBUTES."6GclientMac_split", ',')) FROM gateway_reports
  ) WHERE mac IS NOT NULL AND mac <> ''
),
c AS (SELECT DISTINCT run_date, mac FROM m),
inv AS (
  SELECT DISTINCT received_date + 3 AS run_date, d.mac AS mac
  FROM (SELECT received_date, unnest(deviceData) AS d FROM cpe_device_events) WHERE d.mac IS NOT NULL
),
n AS (SELECT DISTINCT run_date, replace(upper(trim(mac)), '-', ':') AS nmac FROM c),
ninv AS (SELECT DISTINCT run_date, replace(upper(trim(mac)), '-', ':') AS nmac FROM inv)
SELECT c.run_date, count(*) AS clients,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM inv WHERE inv.run_date = c.run_date AND inv.mac = c.mac)) AS exact,
  (SELECT count(*) FROM n WHERE n.run_date = c.run_date) AS normalized_clients,
  (SELECT count(*) FROM n WHERE n.run_date = c.run_date
     AND EXISTS (SELECT 1 FROM ninv WHERE ninv.run_date = n.run_date AND ninv.nmac = n.nmac)) AS normalized
FROM c GROUP BY c.run_date
