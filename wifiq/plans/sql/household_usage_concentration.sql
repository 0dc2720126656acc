-- Busiest client per gateway over 2026-05-01 00:00 .. 05-02 00:00, rerun copies removed.
WITH d AS (
  SELECT DISTINCT * FROM client_hour_history
  WHERE received_hour >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND received_hour <= TIMESTAMPTZ '2026-05-02 00:00:00+00'
),
c AS (
  SELECT accountSourceId, deviceSourceId, clientMac, sum(packets_sent) AS usage
  FROM d WHERE client_type = 'connected_client' GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY accountSourceId, deviceSourceId
    ORDER BY usage DESC NULLS LAST, clientMac) AS rn,
    sum(usage) OVER (PARTITION BY accountSourceId, deviceSourceId) AS total_usage,
    count(*) OVER (PARTITION BY accountSourceId, deviceSourceId) AS clients
  FROM c
)
SELECT accountSourceId, deviceSourceId, total_usage, clientMac AS top_client, usage / total_usage AS top_share, clients
FROM r WHERE rn = 1 AND total_usage > 0
