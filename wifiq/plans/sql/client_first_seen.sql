-- Per gateway and client MAC listed in the three client lists.
WITH m AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '2G' AS tag,
    unnest(string_split(RAWATTRIBUTES."2GclientMac_split", ',')) AS mac FROM gateway_reports
  UNION ALL SELECT device.deviceSourceId, received_hour, '5G',
    unnest(string_split(RAWATTRIBUTES."5GclientMac_split", ',')) FROM gateway_reports
  UNION ALL SELECT device.deviceSourceId, received_hour, '6G',
    unnest(string_split(RAWATTRIBUTES."6GclientMac_split", ',')) FROM gateway_reports
)
SELECT deviceSourceId, mac AS clientMac, min(received_hour) AS first_hour, max(received_hour) AS last_hour,
  count(DISTINCT received_hour) AS hours, count(DISTINCT tag) AS bands
FROM m WHERE deviceSourceId IS NOT NULL AND mac IS NOT NULL AND mac <> ''
GROUP BY ALL
