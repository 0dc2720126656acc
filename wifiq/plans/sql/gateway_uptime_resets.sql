-- Hours whose largest uptime reading is below the previous reading hour's.
WITH h AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour,
    max(CASE WHEN regexp_full_match(trim(RAWATTRIBUTES.UPTIME_split), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(RAWATTRIBUTES.UPTIME_split) AS BIGINT) END) AS uptime,
    bool_or(RAWATTRIBUTES.rdkb_rebootreason_split IS NOT NULL) AS reported_reboot
  FROM gateway_reports WHERE device.deviceSourceId IS NOT NULL
  GROUP BY ALL
),
r AS (
  SELECT *, lag(received_hour) OVER w AS previous_hour, lag(uptime) OVER w AS previous_uptime
  FROM h WHERE uptime IS NOT NULL
  WINDOW w AS (PARTITION BY deviceSourceId ORDER BY received_hour)
)
SELECT deviceSourceId, received_hour, uptime, previous_hour, previous_uptime, reported_reboot
FROM r WHERE uptime < previous_uptime
