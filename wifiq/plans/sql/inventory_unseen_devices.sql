-- Inventory MACs that no report lists as a client or pod.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM cpe_device_events),
inv AS (
  SELECT rid, device.deviceSourceId AS deviceSourceId, received_date, unnest(deviceData) AS d FROM r
),
seen AS (
  SELECT DISTINCT replace(upper(trim(m)), '-', ':') AS mac FROM (
    SELECT unnest(string_split(RAWATTRIBUTES."2GclientMac_split", ',')) AS m FROM gateway_reports
    UNION ALL SELECT unnest(string_split(RAWATTRIBUTES."5GclientMac_split", ',')) FROM gateway_reports
    UNION ALL SELECT unnest(string_split(RAWATTRIBUTES."6GclientMac_split", ',')) FROM gateway_reports
    UNION ALL SELECT unnest(string_split(RAWATTRIBUTES."2GPodMac_split", ',')) FROM gateway_reports
    UNION ALL SELECT unnest(string_split(RAWATTRIBUTES."5GPodMac_split", ',')) FROM gateway_reports
  ) WHERE m IS NOT NULL AND m <> ''
)
SELECT deviceSourceId, replace(upper(trim(d.mac)), '-', ':') AS mac, count(DISTINCT rid) AS snapshots,
  max(received_date) AS last_date
FROM inv
WHERE d.mac IS NOT NULL AND deviceSourceId IS NOT NULL
  AND replace(upper(trim(d.mac)), '-', ':') NOT IN (SELECT mac FROM seen)
GROUP BY 1, 2
