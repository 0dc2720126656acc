-- Hardware family and gateway count per firmware text.
SELECT device.firmwareVersion AS firmwareVersion,
  CASE substr(device.firmwareVersion, 1, 6)
    WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
    WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL,
  count(DISTINCT device.deviceSourceId) AS gateways
FROM gateway_reports
GROUP BY ALL
