-- Highest tier of 2026-05-03 for each gateway of the run window.
WITH gw AS (SELECT DISTINCT device.deviceSourceId AS deviceSourceId FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00'
            AND device.accountSourceId IS NOT NULL AND device.deviceSourceId IS NOT NULL),
t AS (SELECT replace(upper(CM_MAC_ADDR), '-', ':') AS k, max(TIER) AS tier FROM modem_tier_daily
      WHERE event_date = DATE '2026-05-03' GROUP BY 1)
SELECT gw.deviceSourceId, t.tier FROM gw LEFT JOIN t ON gw.deviceSourceId = t.k
