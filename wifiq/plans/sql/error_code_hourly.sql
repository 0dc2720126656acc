-- Events, summed counts and gateways per hour and event code.
WITH e AS (
  SELECT received_hour, device.deviceSourceId AS gw, unnest(RDKBEVENTS) AS ev FROM gateway_reports
)
SELECT received_hour, ev.eventCode AS eventCode, count(*) AS events,
  sum(ev.eventCount) AS total_count, count(DISTINCT gw) AS gateways
FROM e
GROUP BY ALL
