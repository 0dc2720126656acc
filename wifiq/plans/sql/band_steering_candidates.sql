-- Dual-band clients on 2.4 GHz with a 2G median RSSI of -55 dBm or stronger.
WITH d AS (
  SELECT DISTINCT * FROM client_hour_history
  WHERE client_type = 'connected_client' AND deviceSourceId IS NOT NULL
),
c AS (
  SELECT deviceSourceId, clientMac,
    count(DISTINCT received_hour) FILTER (WHERE tag = '2G') AS hours_2g,
    count(DISTINCT received_hour) FILTER (WHERE tag <> '2G') AS hours_fast,
    quantile_disc(rssi, 0.5) FILTER (WHERE tag = '2G') AS median_rssi_2g
  FROM d GROUP BY ALL
)
SELECT * FROM c WHERE hours_2g >= 3 AND median_rssi_2g >= -55 AND hours_fast >= 1
