-- Reported hours, missing hours and the longest silence over 2026-05-04 00:00 .. 05-06 23:00.
WITH h AS (
  SELECT DISTINCT device.deviceSourceId AS deviceSourceId, received_hour,
    CAST(epoch(received_hour) - epoch(TIMESTAMPTZ '2026-05-04 00:00:00+00') AS BIGINT) // 3600 AS o
  FROM gateway_reports
  WHERE device.deviceSourceId IS NOT NULL
    AND received_hour >= TIMESTAMPTZ '2026-05-04 00:00:00+00'
    AND received_hour <= TIMESTAMPTZ '2026-05-06 23:00:00+00'
),
g AS (
  SELECT deviceSourceId, o, coalesce(o - lag(o) OVER (PARTITION BY deviceSourceId ORDER BY o) - 1, o) AS before
  FROM h
)
SELECT deviceSourceId, count(*) AS hours_reported, 72 - count(*) AS missing_hours,
  greatest(max(before), 71 - max(o)) AS longest_gap,
  (SELECT min(received_hour) FROM h h2 WHERE h2.deviceSourceId = g.deviceSourceId) AS first_hour,
  (SELECT max(received_hour) FROM h h2 WHERE h2.deviceSourceId = g.deviceSourceId) AS last_hour
FROM g GROUP BY deviceSourceId
