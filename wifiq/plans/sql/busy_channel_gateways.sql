-- Gateways whose 5 GHz hour value reached 80 in three or more hours.
WITH h AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour,
    max(CASE WHEN regexp_full_match(trim(RAWATTRIBUTES.Wifi_5G_utilization_split), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
        THEN CAST(trim(RAWATTRIBUTES.Wifi_5G_utilization_split) AS DOUBLE) END) AS u
  FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL
  GROUP BY ALL
)
SELECT deviceSourceId, count(*) FILTER (WHERE u >= 80) AS busy_hours, max(u) AS peak,
  min(received_hour) FILTER (WHERE u >= 80) AS first_busy_hour
FROM h GROUP BY ALL
HAVING count(*) FILTER (WHERE u >= 80) >= 3
