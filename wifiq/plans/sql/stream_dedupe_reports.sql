-- Distinct and repeated reports per hour.
WITH d AS (
  SELECT received_hour, count(*) AS n FROM gateway_reports GROUP BY device, RAWATTRIBUTES, RDKBEVENTS, received_hour
)
SELECT received_hour, count(*) AS distinct_reports, sum(n) - count(*) AS repeats_dropped FROM d GROUP BY 1
