-- Largest Wi-Fi error code and count per gateway-hour of the run window.
WITH e AS (
  SELECT device.accountSourceId AS a, device.deviceSourceId AS g, received_hour, unnest(RDKBEVENTS) AS ev
  FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00'
)
SELECT a AS accountSourceId, g AS deviceSourceId, received_hour, max(ev.eventCode) AS eventCode,
  max(ev.eventCount) AS eventCount
FROM e WHERE ev.eventCode LIKE '%WIFI_ERROR%'
GROUP BY ALL
