-- Reboots and Wi-Fi errors in the 24 hours on either side of each firmware change.
WITH r AS (
  SELECT DISTINCT * FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL
), h AS (
  SELECT device.deviceSourceId AS gw, received_hour AS t, max(device.firmwareVersion) AS fw,
    count(RAWATTRIBUTES.rdkb_rebootreason_split) > 0 AS rebooted,
    sum(coalesce(list_sum(list_transform(list_filter(RDKBEVENTS, lambda e: e.eventCode LIKE '%WIFI_ERROR%'), lambda e: e.eventCount)), 0)) AS errors
  FROM r GROUP BY ALL
), changes AS (
  SELECT * FROM (SELECT gw, t, fw, lag(fw) OVER (PARTITION BY gw ORDER BY t) AS old FROM h WHERE fw IS NOT NULL) WHERE fw <> old
), near AS (
  SELECT c.*, h.t < c.t AS earlier, h.rebooted, h.errors, h.t IS NOT NULL AS seen
  FROM changes c LEFT JOIN h ON h.gw = c.gw AND h.t <> c.t AND h.t BETWEEN c.t - INTERVAL 24 HOURS AND c.t + INTERVAL 24 HOURS
)
SELECT old AS from_firmware, fw AS to_firmware, count(DISTINCT gw) AS gateways,
  count_if(earlier) AS hours_before, count_if(NOT earlier) AS hours_after,
  count_if(earlier AND rebooted) AS reboot_hours_before, count_if(NOT earlier AND rebooted) AS reboot_hours_after,
  coalesce(sum(errors) FILTER (earlier), 0) AS errors_before, coalesce(sum(errors) FILTER (NOT earlier), 0) AS errors_after
FROM near GROUP BY ALL
