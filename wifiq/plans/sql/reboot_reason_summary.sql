-- Reboot reports per reason (trimmed, lower-cased) and hardware family.
SELECT lower(trim(RAWATTRIBUTES.rdkb_rebootreason_split)) AS reason,
  CASE substr(device.firmwareVersion, 1, 6)
    WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
    WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL,
  count(*) AS reports,
  count(DISTINCT device.deviceSourceId) AS gateways,
  count(DISTINCT CASE WHEN device.deviceSourceId IS NOT NULL
        THEN struct_pack(g := device.deviceSourceId, h := received_hour) END) AS gateway_hours
FROM gateway_reports
WHERE RAWATTRIBUTES.rdkb_rebootreason_split IS NOT NULL
GROUP BY ALL
