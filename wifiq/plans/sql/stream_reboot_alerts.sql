-- Gateways with reboots in two or more hours of one UTC day.
SELECT device.deviceSourceId AS deviceSourceId, CAST(timezone('UTC', received_hour) AS DATE) AS day,
  count(DISTINCT received_hour) AS reboot_hours, count(*) AS reboot_reports
FROM gateway_reports
WHERE device.deviceSourceId IS NOT NULL AND RAWATTRIBUTES.rdkb_rebootreason_split IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT received_hour) >= 2
