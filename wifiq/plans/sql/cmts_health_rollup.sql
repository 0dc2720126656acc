-- Gateways, reboot reports and Wi-Fi error counts per head-end and hour.
SELECT RAWATTRIBUTES.CMTSMAC_split AS CMTSMAC_split, received_hour,
  count(DISTINCT device.deviceSourceId) AS gateways,
  count(*) FILTER (WHERE RAWATTRIBUTES.rdkb_rebootreason_split IS NOT NULL) AS reboot_reports,
  CAST(coalesce(sum(coalesce(list_sum(list_transform(
      list_filter(RDKBEVENTS, lambda e: e.eventCode LIKE '%WIFI_ERROR%'), lambda e: coalesce(e.eventCount, 0))), 0)), 0) AS BIGINT)
    AS wifi_error_count
FROM gateway_reports
GROUP BY ALL
