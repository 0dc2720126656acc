-- Strongest pod signal per band and gateway-hour of the run window; 2G pods need a 5G pod.
WITH pods AS (
  SELECT a, g, h, tag, l_mac[i] AS clientMac, l_rssi[i] AS rssi
  FROM (SELECT device.accountSourceId AS a, device.deviceSourceId AS g, received_hour AS h, '5G' AS tag,
          string_split(RAWATTRIBUTES."5GPodMac_split", ',') AS l_mac, string_split(RAWATTRIBUTES."5GPodRSSI_split", ',') AS l_rssi
        FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00' AND device.accountSourceId IS NOT NULL
          AND RAWATTRIBUTES."5GPodMac_split" IS NOT NULL AND RAWATTRIBUTES."5GPodRSSI_split" IS NOT NULL
        UNION ALL
        SELECT device.accountSourceId, device.deviceSourceId, received_hour, '2G',
          string_split(RAWATTRIBUTES."2GPodMac_split", ','), string_split(RAWATTRIBUTES."2GPodRSSI_split", ',')
        FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00' AND device.accountSourceId IS NOT NULL
          AND RAWATTRIBUTES."2GPodMac_split" IS NOT NULL AND RAWATTRIBUTES."2GPodRSSI_split" IS NOT NULL) b,
       LATERAL (SELECT unnest(range(1, greatest(len(l_mac), len(l_rssi)) + 1)) AS i) p
),
kept_pods AS (SELECT * FROM pods WHERE clientMac IS NOT NULL AND clientMac <> ''),
with5 AS (
  SELECT * FROM kept_pods k
  WHERE tag = '5G' OR EXISTS (SELECT 1 FROM kept_pods f WHERE f.tag = '5G'
    AND f.a IS NOT DISTINCT FROM k.a AND f.g IS NOT DISTINCT FROM k.g AND f.h = k.h)
),
pod_rows AS (
  SELECT a AS accountSourceId, g AS deviceSourceId, clientMac, tag, h AS received_hour,
    TRY_CAST(trim(max(rssi)) AS DOUBLE) AS rssi, 'pod' AS client_type
  FROM with5 GROUP BY a, g, clientMac, tag, h
)
SELECT * FROM pod_rows
