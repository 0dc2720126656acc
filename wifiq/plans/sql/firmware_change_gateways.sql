-- Per gateway and firmware text, for gateways with two or more versions.
WITH v AS (
  SELECT device.deviceSourceId AS deviceSourceId, device.firmwareVersion AS firmwareVersion,
    min(received_hour) AS first_hour, max(received_hour) AS last_hour, count(*) AS reports
  FROM gateway_reports
  WHERE device.deviceSourceId IS NOT NULL AND device.firmwareVersion IS NOT NULL
  GROUP BY ALL
)
SELECT deviceSourceId, firmwareVersion, first_hour, last_hour, reports,
  CASE substr(firmwareVersion, 1, 6)
    WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
    WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL
FROM v
WHERE deviceSourceId IN (SELECT deviceSourceId FROM v GROUP BY 1 HAVING count(*) >= 2)
