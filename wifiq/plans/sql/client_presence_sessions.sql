-- Maximal runs of consecutive hours per gateway and client.
WITH h AS (
  SELECT DISTINCT deviceSourceId, clientMac, received_hour FROM client_hour_history WHERE deviceSourceId IS NOT NULL
),
g AS (
  SELECT *, CAST(epoch(received_hour) AS BIGINT) // 3600
    - row_number() OVER (PARTITION BY deviceSourceId, clientMac ORDER BY received_hour) AS island
  FROM h
)
SELECT deviceSourceId, clientMac, min(received_hour) AS session_start, max(received_hour) AS session_end,
  count(*) AS hours
FROM g GROUP BY deviceSourceId, clientMac, island
