-- Streaming devices against the others, rerun copies removed.
WITH d AS (SELECT DISTINCT * FROM client_hour_history WHERE client_type = 'connected_client')
SELECT streamingDevice, count(DISTINCT clientMac) AS clients, count(*) AS client_hours,
  sum(packets_sent) AS usage, quantile_disc(rssi, 0.5) AS median_rssi
FROM d GROUP BY ALL
