-- Distinct clients and pods per gateway and UTC day, and the busiest hour.
WITH b AS (
  SELECT DISTINCT accountSourceId, deviceSourceId, CAST(timezone('UTC', received_hour) AS DATE) AS day,
    received_hour, clientMac, client_type
  FROM client_hour_history
),
ph AS (
  SELECT accountSourceId, deviceSourceId, day, received_hour, count(*) AS n
  FROM b WHERE client_type = 'connected_client' GROUP BY ALL
),
pk AS (SELECT accountSourceId, deviceSourceId, day, max(n) AS peak FROM ph GROUP BY ALL),
pd AS (
  SELECT accountSourceId, deviceSourceId, day,
    count(DISTINCT clientMac) FILTER (WHERE client_type = 'connected_client') AS clients,
    count(DISTINCT clientMac) FILTER (WHERE client_type = 'pod') AS pods,
    count(*) FILTER (WHERE client_type = 'connected_client') AS client_hours
  FROM b GROUP BY ALL
)
SELECT pd.accountSourceId, pd.deviceSourceId, pd.day, clients, pods, client_hours,
  coalesce(pk.peak, 0) AS peak_clients
FROM pd LEFT JOIN pk ON pd.accountSourceId IS NOT DISTINCT FROM pk.accountSourceId
  AND pd.deviceSourceId IS NOT DISTINCT FROM pk.deviceSourceId AND pd.day = pk.day
