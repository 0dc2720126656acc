-- Utilization per hardware family, band and hour, finite decimals only.
WITH r AS (
  SELECT CASE substr(device.firmwareVersion, 1, 6)
    WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
    WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL, received_hour, RAWATTRIBUTES AS ra FROM gateway_reports
),
v AS (
  SELECT GW_MODEL, '2G' AS tag, received_hour, trim(ra.Wifi_2G_utilization_split) AS u FROM r
  UNION ALL SELECT GW_MODEL, '5G', received_hour, trim(ra.Wifi_5G_utilization_split) FROM r
  UNION ALL SELECT GW_MODEL, '6G', received_hour, trim(ra.Wifi_6G_utilization_split) FROM r
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(u, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(u AS DOUBLE) END AS val FROM v
)
SELECT GW_MODEL, tag, received_hour, count(*) AS reports, avg(val) AS mean_util, max(val) AS max_util,
  count(*) FILTER (WHERE val >= 80) AS busy_reports
FROM p WHERE val IS NOT NULL
GROUP BY ALL
