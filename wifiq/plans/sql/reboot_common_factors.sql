-- Reboot rates of gateway-hours by every set of shared attributes.
WITH h AS (
  SELECT device.deviceSourceId AS gw, received_hour, max(device.firmwareVersion) AS firmware, max(RAWATTRIBUTES.CMTSMAC_split) AS cmts,
    max(device.postalCode) AS postal_code, max(device.model) AS model, count(RAWATTRIBUTES.rdkb_rebootreason_split) > 0 AS rebooted
  FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL GROUP BY ALL
), s AS (
  SELECT firmware, cmts, postal_code, model, grouping(firmware, cmts, postal_code, model) AS g, count(DISTINCT gw) AS gateways,
    count(DISTINCT gw) FILTER (rebooted) AS rebooted_gateways, count(*) AS hours, count_if(rebooted) AS reboot_hours
  FROM h GROUP BY CUBE (firmware, cmts, postal_code, model)
)
SELECT firmware, cmts, postal_code, model, gateways, rebooted_gateways, hours, reboot_hours,
  (reboot_hours / hours) / nullif((SELECT count_if(rebooted) / count(*) FROM h), 0) AS lift
FROM s WHERE gateways >= 2 AND g < 15 AND (g & 8 > 0 OR firmware IS NOT NULL) AND (g & 4 > 0 OR cmts IS NOT NULL)
  AND (g & 2 > 0 OR postal_code IS NOT NULL) AND (g & 1 > 0 OR model IS NOT NULL)
