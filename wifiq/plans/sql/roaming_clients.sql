-- Clients on two or more bands of one gateway within an hour.
WITH c AS (SELECT * FROM client_hour_history WHERE client_type = 'connected_client'),
h AS (SELECT deviceSourceId, clientMac, received_hour, count(DISTINCT tag) AS n FROM c GROUP BY ALL)
SELECT h.deviceSourceId, h.clientMac, count(*) FILTER (WHERE n >= 2) AS roaming_hours,
  (SELECT count(DISTINCT tag) FROM c WHERE c.deviceSourceId IS NOT DISTINCT FROM h.deviceSourceId
     AND c.clientMac = h.clientMac) AS bands,
  count(*) AS hours
FROM h GROUP BY h.deviceSourceId, h.clientMac
HAVING count(*) FILTER (WHERE n >= 2) >= 1
