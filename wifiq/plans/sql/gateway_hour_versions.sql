-- One version of a gateway-hour per delivery that brought reports of it.
WITH d AS (
  SELECT deviceSourceId, received_hour, delivery, count(*) AS n FROM report_arrivals GROUP BY ALL
)
SELECT deviceSourceId, received_hour, row_number() OVER w AS version, delivery,
  (sum(n) OVER w)::bigint AS reports, lead(delivery) OVER w AS replaced_by
FROM d WINDOW w AS (PARTITION BY deviceSourceId, received_hour ORDER BY delivery)
