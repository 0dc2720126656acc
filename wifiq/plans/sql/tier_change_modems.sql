-- Modems with two or more distinct tiers.
SELECT replace(upper(trim(CM_MAC_ADDR)), '-', ':') AS deviceSourceId, count(DISTINCT TIER) AS tiers,
  min(event_date) AS first_date, max(event_date) AS last_date, max(TIER) AS max_tier
FROM modem_tier_daily GROUP BY 1 HAVING count(DISTINCT TIER) >= 2
