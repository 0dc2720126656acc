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
)
SELECT accountSourceId, deviceSourceId, AccountId, GW_MODEL, make, postalCode, model, clientMac, total_clients, med_rssi, noise, med_snr, med_maxtx, med_tx, med_maxrx, med_rx, channel_utilization,
       sum_usage, sum_retransmissions, sum_reboot, channel_width, tag, client_type, rows
FROM profiles
