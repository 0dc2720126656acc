-- Gateways, clients and weak-signal share per postal code and family, rerun copies removed.
WITH d AS (SELECT DISTINCT * FROM client_hour_history)
SELECT postalCode, GW_MODEL, count(DISTINCT deviceSourceId) AS gateways, count(DISTINCT clientMac) AS clients,
  count(*) AS client_hours, quantile_disc(rssi, 0.5) AS median_rssi,
  CAST(count(*) FILTER (WHERE rssi < -75) AS DOUBLE) / nullif(count(rssi), 0) AS weak_share
FROM d WHERE client_type = 'connected_client'
GROUP BY ALL
