-- Client entries, distinct MACs and mean RSSI per family and band, all reports.
WITH entries AS (
  SELECT a, g, h, GW_MODEL, '2G' AS tag, l_clientMac[i] AS clientMac, l_rssi[i] AS rssi, l_channel_width[i] AS channel_width, l_noise[i] AS noise, l_packets_sent[i] AS packets_sent, l_snr[i] AS snr, l_maxtx[i] AS maxtx, l_maxrx[i] AS maxrx, l_tx[i] AS tx, l_rx[i] AS rx, l_retransmissions[i] AS retransmissions, l_errorsent[i] AS errorsent
  FROM (SELECT device.accountSourceId AS a, device.deviceSourceId AS g, received_hour AS h,
          CASE substr(device.firmwareVersion, 1, 6)
      WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
      WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL, string_split(RAWATTRIBUTES."2GclientMac_split", ',') AS l_clientMac, string_split(RAWATTRIBUTES."2GRSSI_split", ',') AS l_rssi, string_split(RAWATTRIBUTES."WIFI_CW_1_split", ',') AS l_channel_width, string_split(RAWATTRIBUTES."NF_1_split", ',') AS l_noise, string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split", ',') AS l_packets_sent, string_split(RAWATTRIBUTES."WIFI_SNR_1_split", ',') AS l_snr, string_split(RAWATTRIBUTES."MAXTX_1_split", ',') AS l_maxtx, string_split(RAWATTRIBUTES."MAXRX_1_split", ',') AS l_maxrx, string_split(RAWATTRIBUTES."WIFI_TX_1_split", ',') AS l_tx, string_split(RAWATTRIBUTES."WIFI_RX_1_split", ',') AS l_rx, string_split(RAWATTRIBUTES."WIFIRetransCount1_split", ',') AS l_retransmissions, string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_1_split", ',') AS l_errorsent
        FROM gateway_reports WHERE TRUE AND RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."2GRSSI_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_CW_1_split" IS NOT NULL AND RAWATTRIBUTES."NF_1_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_SNR_1_split" IS NOT NULL AND RAWATTRIBUTES."MAXTX_1_split" IS NOT NULL AND RAWATTRIBUTES."MAXRX_1_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_TX_1_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_RX_1_split" IS NOT NULL AND RAWATTRIBUTES."WIFIRetransCount1_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_ERRORSSENT_1_split" IS NOT NULL) b,
       LATERAL (SELECT unnest(range(1, greatest(len(l_clientMac), len(l_rssi), len(l_channel_width), len(l_noise), len(l_packets_sent), len(l_snr), len(l_maxtx), len(l_maxrx), len(l_tx), len(l_rx), len(l_retransmissions), len(l_errorsent)) + 1)) AS i) p
  UNION ALL
  SELECT a, g, h, GW_MODEL, '5G' AS tag, l_clientMac[i] AS clientMac, l_rssi[i] AS rssi, l_channel_width[i] AS channel_width, l_noise[i] AS noise, l_packets_sent[i] AS packets_sent, l_snr[i] AS snr, l_maxtx[i] AS maxtx, l_maxrx[i] AS maxrx, l_tx[i] AS tx, l_rx[i] AS rx, l_retransmissions[i] AS retransmissions, l_errorsent[i] AS errorsent
  FROM (SELECT device.accountSourceId AS a, device.deviceSourceId AS g, received_hour AS h,
          CASE substr(device.firmwareVersion, 1, 6)
      WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
      WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL, string_split(RAWATTRIBUTES."5GclientMac_split", ',') AS l_clientMac, string_split(RAWATTRIBUTES."5GRSSI_split", ',') AS l_rssi, string_split(RAWATTRIBUTES."WIFI_CW_2_split", ',') AS l_channel_width, string_split(RAWATTRIBUTES."NF_2_split", ',') AS l_noise, string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split", ',') AS l_packets_sent, string_split(RAWATTRIBUTES."WIFI_SNR_2_split", ',') AS l_snr, string_split(RAWATTRIBUTES."MAXTX_2_split", ',') AS l_maxtx, string_split(RAWATTRIBUTES."MAXRX_2_split", ',') AS l_maxrx, string_split(RAWATTRIBUTES."WIFI_TX_2_split", ',') AS l_tx, string_split(RAWATTRIBUTES."WIFI_RX_2_split", ',') AS l_rx, string_split(RAWATTRIBUTES."WIFIRetransCount2_split", ',') AS l_retransmissions, string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_2_split", ',') AS l_errorsent
        FROM gateway_reports WHERE TRUE AND RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."5GRSSI_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_CW_2_split" IS NOT NULL AND RAWATTRIBUTES."NF_2_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_SNR_2_split" IS NOT NULL AND RAWATTRIBUTES."MAXTX_2_split" IS NOT NULL AND RAWATTRIBUTES."MAXRX_2_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_TX_2_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_RX_2_split" IS NOT NULL AND RAWATTRIBUTES."WIFIRetransCount2_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_ERRORSSENT_2_split" IS NOT NULL) b,
       LATERAL (SELECT unnest(range(1, greatest(len(l_clientMac), len(l_rssi), len(l_channel_width), len(l_noise), len(l_packets_sent), len(l_snr), len(l_maxtx), len(l_maxrx), len(l_tx), len(l_rx), len(l_retransmissions), len(l_errorsent)) + 1)) AS i) p
  UNION ALL
  SELECT a, g, h, GW_MODEL, '6G' AS tag, l_clientMac[i] AS clientMac, l_rssi[i] AS rssi, l_channel_width[i] AS channel_width, l_noise[i] AS noise, '0' AS packets_sent, '0' AS snr, '0' AS maxtx, '0' AS maxrx, l_tx[i] AS tx, l_rx[i] AS rx, '0' AS retransmissions, '0' AS errorsent
  FROM (SELECT device.accountSourceId AS a, device.deviceSourceId AS g, received_hour AS h,
          CASE substr(device.firmwareVersion, 1, 6)
      WHEN 'TG3482' THEN 'XB6-A' WHEN 'CGM414' THEN 'XB6-T' WHEN 'CGM433' THEN 'XB7-T'
      WHEN 'TG4482' THEN 'XB7-C' WHEN 'CGM498' THEN 'XB8-T' ELSE 'None' END AS GW_MODEL, string_split(RAWATTRIBUTES."6GclientMac_split", ',') AS l_clientMac, string_split(RAWATTRIBUTES."6GRSSI_split", ',') AS l_rssi, string_split(RAWATTRIBUTES."WIFI_CW_17_split", ',') AS l_channel_width, string_split(RAWATTRIBUTES."NF_3_split", ',') AS l_noise, string_split(RAWATTRIBUTES."WIFI_TX_17_split", ',') AS l_tx, string_split(RAWATTRIBUTES."WIFI_RX_17_split", ',') AS l_rx
        FROM gateway_reports WHERE TRUE AND RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."6GRSSI_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_CW_17_split" IS NOT NULL AND RAWATTRIBUTES."NF_3_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_TX_17_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_RX_17_split" IS NOT NULL) b,
       LATERAL (SELECT unnest(range(1, greatest(len(l_clientMac), len(l_rssi), len(l_channel_width), len(l_noise), len(l_tx), len(l_rx)) + 1)) AS i) p
),
kept AS (SELECT * FROM entries WHERE clientMac IS NOT NULL AND clientMac <> '')
SELECT GW_MODEL, tag, count(*) AS entries, count(DISTINCT clientMac) AS distinct_clients,
  avg(CASE WHEN regexp_full_match(trim(rssi), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(rssi) AS DOUBLE) END) AS mean_rssi
FROM kept GROUP BY ALL
