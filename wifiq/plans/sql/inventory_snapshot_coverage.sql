-- Completeness of the inventory feed per snapshot date.
WITH s AS (
  SELECT received_date, count(*) AS rows, count(DISTINCT device.deviceSourceId) AS gateways,
    count(*) FILTER (WHERE deviceData IS NULL) AS null_lists,
    count(*) FILTER (WHERE len(deviceData) = 0) AS empty_lists,
    coalesce(sum(coalesce(len(deviceData), 0)), 0) AS devices
  FROM cpe_device_events GROUP BY 1
),
dup AS (
  SELECT received_date, sum(n - 1) AS exact_repeats
  FROM (SELECT received_date, count(*) AS n FROM cpe_device_events GROUP BY device, deviceData, received_date)
  GROUP BY 1
)
SELECT s.received_date, rows, gateways, null_lists, empty_lists, devices,
  CAST(coalesce(exact_repeats, 0) AS BIGINT) AS exact_repeats
FROM s LEFT JOIN dup ON s.received_date = dup.received_date
