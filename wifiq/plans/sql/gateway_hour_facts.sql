-- Health text maxima and per-band utilization per gateway-hour of the run window.
SELECT device.accountSourceId AS accountSourceId, device.deviceSourceId AS deviceSourceId, received_hour,
  max(RAWATTRIBUTES.AccountId) AS AccountId,
  max(RAWATTRIBUTES.WIFI_ERROR_Diag3DataCorrupt) AS diag3datacorrupt_error,
  max(RAWATTRIBUTES.LoadAvg_split) AS loadavg_split,
  max(RAWATTRIBUTES.thermal_ChipTemp_split) AS thermal_chiptemp_split,
  max(RAWATTRIBUTES.thermal_fanspeed_split) AS thermal_fanspeed_split,
  max(RAWATTRIBUTES.UPTIME_split) AS uptime_split,
  max(RAWATTRIBUTES.WIFI_INFO_clientdisconnect) AS wifi_info_clientdisconnect,
  TRY_CAST(trim(max(RAWATTRIBUTES.Wifi_2G_utilization_split)) AS DOUBLE) AS util_2g,
  TRY_CAST(trim(max(RAWATTRIBUTES.Wifi_5G_utilization_split)) AS DOUBLE) AS util_5g,
  TRY_CAST(trim(max(RAWATTRIBUTES.Wifi_6G_utilization_split)) AS DOUBLE) AS util_6g
FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00' AND device.accountSourceId IS NOT NULL
GROUP BY ALL
