-- Pods and their signal per household gateway, rerun copies removed.
WITH d AS (SELECT DISTINCT * FROM client_hour_history WHERE client_type = 'pod')
SELECT accountSourceId, deviceSourceId, count(DISTINCT clientMac) AS pods,
  count(DISTINCT struct_pack(m := clientMac, h := received_hour)) AS pod_hours,
  quantile_disc(rssi, 0.5) AS median_pod_rssi, min(rssi) AS weakest_pod_rssi
FROM d GROUP BY ALL
