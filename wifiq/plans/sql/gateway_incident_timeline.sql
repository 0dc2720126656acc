-- Reboots, firmware changes, error bursts and tier changes per gateway, numbered in order.
WITH h AS (
  SELECT device.deviceSourceId AS gw, received_hour AS t, max(device.firmwareVersion) AS fw, max(RAWATTRIBUTES.rdkb_rebootreason_split) AS reason
  FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL GROUP BY ALL
), ev AS (
  SELECT device.deviceSourceId AS gw, received_hour AS t, unnest(RDKBEVENTS) AS e FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL
), tiers AS (
  SELECT replace(upper(trim(CM_MAC_ADDR)), '-', ':') AS gw, event_date AS d, max(TIER) AS tier FROM modem_tier_daily GROUP BY ALL HAVING max(TIER) IS NOT NULL
), found AS (
  SELECT gw, t, 'reboot' AS kind, reason AS detail FROM h WHERE reason IS NOT NULL
  UNION ALL SELECT gw, t, 'firmware', fw FROM (SELECT *, lag(fw) OVER (PARTITION BY gw ORDER BY t) AS old FROM h WHERE fw IS NOT NULL) WHERE fw <> old
  UNION ALL SELECT gw, t, 'errors', sum(e.eventCount)::text FROM ev WHERE e.eventCode LIKE '%WIFI_ERROR%' GROUP BY gw, t HAVING sum(e.eventCount) >= 100
  UNION ALL SELECT gw, d::timestamp AT TIME ZONE 'UTC', 'tier', tier FROM (SELECT *, lag(tier) OVER (PARTITION BY gw ORDER BY d) AS old FROM tiers) WHERE tier <> old
)
SELECT gw AS deviceSourceId, t AS happened_at, kind, detail, row_number() OVER (PARTITION BY gw ORDER BY t, kind) AS incident_no FROM found
