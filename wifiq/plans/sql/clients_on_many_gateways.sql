-- Client MACs under two or more gateways.
SELECT clientMac, count(DISTINCT deviceSourceId) AS gateways, min(received_hour) AS first_hour,
  max(received_hour) AS last_hour,
  count(DISTINCT struct_pack(g := deviceSourceId, h := received_hour)) AS client_hours
FROM client_hour_history WHERE client_type = 'connected_client'
GROUP BY 1 HAVING count(DISTINCT deviceSourceId) >= 2
