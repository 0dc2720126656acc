-- Signal and transmit rate of connected clients per service tier of the same day.
WITH t AS (
  SELECT replace(upper(trim(CM_MAC_ADDR)), '-', ':') AS k, event_date AS day, max(TIER) AS tier
  FROM modem_tier_daily GROUP BY ALL
),
d AS (SELECT DISTINCT * FROM client_hour_history WHERE client_type = 'connected_client'),
j AS (
  SELECT d.deviceSourceId, d.rssi, d.tx, t.tier FROM d LEFT JOIN t
    ON d.deviceSourceId = t.k AND CAST(timezone('UTC', d.received_hour) AS DATE) = t.day
)
SELECT tier, count(DISTINCT deviceSourceId) AS gateways, count(*) AS client_hours,
  quantile_disc(rssi, 0.5) AS median_rssi, quantile_disc(tx, 0.5) AS median_tx
FROM j GROUP BY ALL
