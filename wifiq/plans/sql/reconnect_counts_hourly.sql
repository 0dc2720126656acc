-- Rapid reconnect entries per gateway-hour of the run window, all accounts.
SELECT device.accountSourceId AS accountSourceId, device.deviceSourceId AS deviceSourceId, received_hour,
  CAST(sum(coalesce(len(string_split(RAWATTRIBUTES.WIFI_REC_1_split, ',')), 0)) AS BIGINT) AS WIFI_REC_1_COUNT,
  CAST(sum(coalesce(len(string_split(RAWATTRIBUTES.WIFI_REC_2_split, ',')), 0)) AS BIGINT) AS WIFI_REC_2_COUNT
FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00'
GROUP BY ALL
