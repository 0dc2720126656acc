-- The 50 gateways with the weakest median connected-client RSSI.
WITH d AS (SELECT DISTINCT * FROM client_hour_history),
g AS (
  SELECT deviceSourceId, quantile_disc(rssi, 0.5) AS median_rssi, count(*) AS client_hours
  FROM d WHERE client_type = 'connected_client' AND rssi IS NOT NULL AND deviceSourceId IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 24
)
SELECT CAST(row_number() OVER (ORDER BY median_rssi, deviceSourceId) AS INTEGER) AS rank,
  deviceSourceId, median_rssi, client_hours
FROM g ORDER BY median_rssi, deviceSourceId LIMIT 50
