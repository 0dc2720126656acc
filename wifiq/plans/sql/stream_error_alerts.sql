-- Gateway-hours whose Wi-Fi error counts reach 100.
WITH e AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, unnest(RDKBEVENTS) AS ev
  FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL
)
SELECT deviceSourceId, received_hour, sum(ev.eventCount) AS total, count(*) AS events
FROM e WHERE ev.eventCode LIKE '%WIFI_ERROR%'
GROUP BY ALL HAVING sum(ev.eventCount) >= 100
