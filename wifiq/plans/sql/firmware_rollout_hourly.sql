-- Gateways and reports per hour and firmware text.
SELECT received_hour, device.firmwareVersion AS firmwareVersion,
  count(DISTINCT device.deviceSourceId) AS gateways, count(*) AS reports
FROM gateway_reports
GROUP BY ALL
