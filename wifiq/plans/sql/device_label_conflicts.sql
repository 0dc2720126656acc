-- MACs whose snapshots of one date disagree on device type.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM cpe_device_events),
e AS (SELECT rid, received_date, unnest(deviceData) AS d FROM r)
SELECT replace(upper(trim(d.mac)), '-', ':') AS mac, received_date,
  count(DISTINCT d.deviceType) AS types, count(DISTINCT rid) AS snapshots
FROM e WHERE d.mac IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT d.deviceType) >= 2
