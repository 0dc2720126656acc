WITH
-- Trailing-window client profiles at T = 2026-05-02 00:00 UTC, written with
-- plain aggregates (DuckDB dialect).  quantile_disc(x, 0.5) is the lower median.
w AS (
  SELECT * FROM client_hour_history
  WHERE received_hour >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
    AND received_hour <= TIMESTAMPTZ '2026-05-02 00:00:00+00'
),
ranked AS (
  SELECT *, max(struct_pack(h := received_hour, t := tag, c := client_type))
              OVER (PARTITION BY accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode, model, clientMac, total_clients) AS latest
  FROM w
),
profiles AS (
  SELECT accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode, model, clientMac, total_clients,
    quantile_disc(rssi, 0.5) AS med_rssi, quantile_disc(noise, 0.5) AS noise,
    quantile_disc(snr, 0.5) AS med_snr, quantile_disc(maxtx, 0.5) AS med_maxtx,
    quantile_disc(tx, 0.5) AS med_tx, quantile_disc(maxrx, 0.5) AS med_maxrx,
    quantile_disc(rx, 0.5) AS med_rx, quantile_disc(channel_utilization, 0.5) AS channel_utilization,
    sum(packets_sent) AS sum_usage, sum(retransmissions) AS sum_retransmissions,
    CAST(sum(reboot) AS BIGINT) AS sum_reboot,
    max(channel_width) AS channel_width, max(tag) AS tag, max(client_type) AS client_type,
    count(*) AS rows,
    min(deviceType) FILTER (WHERE struct_pack(h := received_hour, t := tag, c := client_type) = latest) AS raw_deviceType,
    min(deviceModel) FILTER (WHERE struct_pack(h := received_hour, t := tag, c := client_type) = latest) AS raw_deviceModel,
    min(CAST(streamingDevice AS INTEGER)) FILTER (WHERE struct_pack(h := received_hour, t := tag, c := client_type) = latest) AS raw_streaming_int,
    min(brand) FILTER (WHERE struct_pack(h := received_hour, t := tag, c := client_type) = latest) AS raw_brand
  FROM ranked
  GROUP BY accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode, model, clientMac, total_clients
),
floors(GW_MODEL, tag, tier, floor) AS (
  VALUES
    ('XB6-A', '2G', 'low', -77.0),
    ('XB6-A', '2G', 'middle', -81.0),
    ('XB6-A', '2G', 'high', -72.0),
    ('XB6-A', '5G', 'low', -89.0),
    ('XB6-A', '5G', 'middle', -95.0),
    ('XB6-A', '5G', 'high', -78.0),
    ('XB6-T', '2G', 'low', -77.0),
    ('XB6-T', '2G', 'middle', -78.0),
    ('XB6-T', '2G', 'high', -75.0),
    ('XB6-T', '5G', 'low', -87.0),
    ('XB6-T', '5G', 'middle', -88.0),
    ('XB6-T', '5G', 'high', -82.0),
    ('XB7-C', '2G', 'low', -84.0),
    ('XB7-C', '2G', 'middle', -85.0),
    ('XB7-C', '2G', 'high', -82.0),
    ('XB7-C', '5G', 'low', -94.0),
    ('XB7-C', '5G', 'middle', -94.0),
    ('XB7-C', '5G', 'high', -85.0),
    ('XB7-T', '2G', 'low', -84.0),
    ('XB7-T', '2G', 'middle', -85.0),
    ('XB7-T', '2G', 'high', -82.0),
    ('XB7-T', '5G', 'low', -94.0),
    ('XB7-T', '5G', 'middle', -94.0),
    ('XB7-T', '5G', 'high', -85.0),
    ('XB8-T', '2G', 'low', -84.0),
    ('XB8-T', '2G', 'middle', -88.0),
    ('XB8-T', '2G', 'high', -75.0),
    ('XB8-T', '5G', 'low', -87.0),
    ('XB8-T', '5G', 'middle', -90.0),
    ('XB8-T', '5G', 'high', -84.0),
    ('XB8-T', '6G', 'low', -87.0),
    ('XB8-T', '6G', 'middle', -90.0),
    ('XB8-T', '6G', 'high', -84.0)
),
tiered AS (
  SELECT p.*, CASE WHEN med_maxrx <= 144 THEN 'low' WHEN med_maxrx <= 444 THEN 'middle'
                   WHEN med_maxrx > 444 THEN 'high' END AS tier
  FROM profiles p
  WHERE accountSourceId IS NOT NULL AND deviceSourceId IS NOT NULL AND AccountId IS NOT NULL
),
sig AS (
  SELECT t.*, f.floor,
    coalesce(CASE WHEN client_type = 'pod' THEN (CASE WHEN (round(CAST(CAST(1 - (med_rssi + 100) / 99.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) < 0 THEN 0.0 WHEN (round(CAST(CAST(1 - (med_rssi + 100) / 99.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) > 1 THEN 1.0 ELSE (round(CAST(CAST(1 - (med_rssi + 100) / 99.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) END)
                  WHEN f.floor IS NOT NULL THEN (CASE WHEN (round(CAST(CAST((med_rssi - f.floor) / (-30.0 - f.floor) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) < 0 THEN 0.0 WHEN (round(CAST(CAST((med_rssi - f.floor) / (-30.0 - f.floor) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) > 1 THEN 1.0 ELSE (round(CAST(CAST((med_rssi - f.floor) / (-30.0 - f.floor) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) END) END, 0.0) AS norm_rssi,
    CASE WHEN t.GW_MODEL = 'XB7-T' AND t.tag = '2G' AND t.tier = 'low' THEN round(CAST(CAST((med_snr + 84) / 54.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE
         ELSE round(CAST(CAST((med_snr - 10) / 20.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE END AS s
  FROM tiered t LEFT JOIN floors f ON f.GW_MODEL = t.GW_MODEL AND f.tag = t.tag AND f.tier = t.tier
),
band AS (
  SELECT accountSourceId, deviceSourceId, AccountId, tag,
         quantile_disc(channel_utilization, 0.5) AS band_utilization
  FROM sig GROUP BY ALL
),
comp AS (
  SELECT s.*, b.band_utilization,
    coalesce(CASE WHEN s.floor IS NULL THEN NULL WHEN s.s <= 0 THEN 0.0 WHEN s.s >= 1 THEN 1.0 ELSE s.norm_rssi END, 0.0) AS norm_snr,
    coalesce(round(CAST(CAST(med_tx / nullif(med_maxtx, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE, 0.0) AS norm_rx,
    coalesce(round(CAST(CAST(med_rx / nullif(med_maxrx, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE, 0.0) AS norm_tx,
    coalesce((CASE WHEN (round(CAST(CAST(1 - sum_reboot / 6.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) < 0 THEN 0.0 WHEN (round(CAST(CAST(1 - sum_reboot / 6.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) > 1 THEN 1.0 ELSE (round(CAST(CAST(1 - sum_reboot / 6.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) END), 0.0) AS norm_reboot,
    coalesce((CASE WHEN (round(CAST(CAST(1 - (trunc(b.band_utilization) - 60) / 40.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) < 0 THEN 0.0 WHEN (round(CAST(CAST(1 - (trunc(b.band_utilization) - 60) / 40.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) > 1 THEN 1.0 ELSE (round(CAST(CAST(1 - (trunc(b.band_utilization) - 60) / 40.0 AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE) END), 1.0) AS norm_util
  FROM sig s JOIN band b
    ON b.accountSourceId = s.accountSourceId AND b.deviceSourceId = s.deviceSourceId
   AND b.AccountId = s.AccountId AND b.tag = s.tag
),
client AS (
  SELECT c.*,
    CASE WHEN client_type = 'pod' THEN round(100 * norm_rssi, 0)
         ELSE round(CAST(CAST(100 * (0.30 * norm_rssi + 0.25 * norm_snr + 0.10 * norm_rx + 0.10 * norm_tx + 0.10 * norm_util + 0.10 * norm_reboot) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE
    END AS WIFI_HAPPINESS_INDEX
  FROM comp c
),
usage AS (
  SELECT accountSourceId, deviceSourceId, AccountId, GW_MODEL, sum(sum_usage) AS highest_usage
  FROM client GROUP BY ALL
),
shared AS (
  SELECT c.*, u.highest_usage, round(CAST(CAST(c.sum_usage / nullif(u.highest_usage, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS packets_perc
  FROM client c JOIN usage u
    ON u.accountSourceId = c.accountSourceId AND u.deviceSourceId = c.deviceSourceId
   AND u.AccountId = c.AccountId AND u.GW_MODEL = c.GW_MODEL
),
quad AS (
  SELECT *,
    CASE WHEN med_maxtx > 444 AND packets_perc >= 0.60 THEN 'hh'
         WHEN med_maxtx > 444 AND packets_perc < 0.60 THEN 'hl'
         WHEN med_maxtx <= 444 AND packets_perc >= 0.60 THEN 'lh'
         WHEN med_maxtx <= 444 AND packets_perc < 0.60 THEN 'll' END AS q_count,
    CASE WHEN med_maxtx >= 444 AND packets_perc >= 0.60 THEN 'hh'
         WHEN med_maxtx >= 444 AND packets_perc < 0.60 THEN 'hl'
         WHEN med_maxtx < 444 AND packets_perc >= 0.60 THEN 'lh'
         WHEN med_maxtx < 444 AND packets_perc < 0.60 THEN 'll' END AS q_weight
  FROM shared
  WHERE make IS NOT NULL AND postalCode IS NOT NULL
),
counts AS (
  SELECT accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode, model,
    count(*) FILTER (WHERE q_count = 'hh') AS n_hh, count(*) FILTER (WHERE q_count = 'hl') AS n_hl,
    count(*) FILTER (WHERE q_count = 'lh') AS n_lh, count(*) FILTER (WHERE q_count = 'll') AS n_ll
  FROM quad GROUP BY accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode, model
),
dist AS (
  SELECT *,
    ((CASE WHEN n_hh = 0 THEN 0.40 ELSE 0 END) + (CASE WHEN n_ll = 0 THEN 0.10 ELSE 0 END)
     + (CASE WHEN n_hl = 0 THEN 0.25 ELSE 0 END) + (CASE WHEN n_lh = 0 THEN 0.30 ELSE 0 END))::DOUBLE
    / nullif((n_hh > 0)::INT + (n_hl > 0)::INT + (n_lh > 0)::INT + (n_ll > 0)::INT, 0) AS distributor
  FROM counts
),
weights AS (
  SELECT *,
    CASE WHEN n_hh > 0 THEN (0.40 + distributor) / n_hh ELSE 0.0 END AS w_hh,
    CASE WHEN n_hl > 0 THEN (0.25 + distributor) / n_hl ELSE 0.0 END AS w_hl,
    CASE WHEN n_lh > 0 THEN (0.30 + distributor) / n_lh ELSE 0.0 END AS w_lh,
    CASE WHEN n_ll > 0 THEN (0.10 + distributor) / n_ll ELSE 0.0 END AS w_ll
  FROM dist
),
contrib AS (
  SELECT q.*, WIFI_HAPPINESS_INDEX / 100.0 *
    CASE q_weight WHEN 'hh' THEN w.w_hh WHEN 'hl' THEN w.w_hl WHEN 'lh' THEN w.w_lh WHEN 'll' THEN w.w_ll END AS contribution
  FROM quad q JOIN weights w
    ON w.accountSourceId = q.accountSourceId AND w.deviceSourceId = q.deviceSourceId AND w.AccountId = q.AccountId
   AND w.GW_MODEL = q.GW_MODEL AND w.make = q.make AND w.postalCode = q.postalCode AND w.model = q.model
),
household AS (
  SELECT accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode,
    round(100 * sum(CAST(contribution AS DECIMAL(38,18))), 2)::DOUBLE AS total
  FROM contrib GROUP BY ALL
)
SELECT accountSourceId, deviceSourceId, AccountId, tag, band_utilization FROM band
