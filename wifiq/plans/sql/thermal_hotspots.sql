-- Gateways whose integer chip temperature reached 100.
WITH r AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour,
    CASE WHEN regexp_full_match(trim(RAWATTRIBUTES.thermal_ChipTemp_split), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(RAWATTRIBUTES.thermal_ChipTemp_split) AS INTEGER) END AS temp
  FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL
)
SELECT deviceSourceId, max(temp) AS max_temp,
  count(DISTINCT received_hour) FILTER (WHERE temp >= 100) AS hot_hours, count(temp) AS readings
FROM r GROUP BY ALL
HAVING max(temp) >= 100
