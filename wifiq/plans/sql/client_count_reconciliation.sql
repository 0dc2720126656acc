-- Band client counts that disagree with the listed MACs.
WITH v AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '2G' AS tag,
    RAWATTRIBUTES.Total_2G_clients_split AS t, RAWATTRIBUTES."2GclientMac_split" AS macs FROM gateway_reports
  UNION ALL SELECT device.deviceSourceId, received_hour, '5G',
    RAWATTRIBUTES.Total_5G_clients_split, RAWATTRIBUTES."5GclientMac_split" FROM gateway_reports
  UNION ALL SELECT device.deviceSourceId, received_hour, '6G',
    RAWATTRIBUTES.Total_6G_clients_split, RAWATTRIBUTES."6GclientMac_split" FROM gateway_reports
),
p AS (
  SELECT deviceSourceId, received_hour, tag,
    CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END AS reported,
    coalesce(len(list_filter(string_split(macs, ','), lambda x: x IS NOT NULL AND x <> '')), 0) AS listed
  FROM v
)
SELECT deviceSourceId, received_hour, tag, count(*) AS mismatched_reports,
  max(abs(reported - listed)) AS max_gap
FROM p WHERE reported IS NOT NULL AND reported <> listed
GROUP BY ALL
