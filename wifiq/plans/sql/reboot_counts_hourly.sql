-- Reboot count per gateway-hour: once per zipped 5 GHz position of each rebooting report.
SELECT device.accountSourceId AS accountSourceId, device.deviceSourceId AS deviceSourceId, received_hour,
  CAST(sum(CASE WHEN RAWATTRIBUTES.rdkb_rebootreason_split IS NULL THEN 0
                WHEN RAWATTRIBUTES."5GclientMac_split" IS NULL OR RAWATTRIBUTES."5GRSSI_split" IS NULL OR RAWATTRIBUTES."WIFI_CW_2_split" IS NULL OR RAWATTRIBUTES."NF_2_split" IS NULL OR RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split" IS NULL OR RAWATTRIBUTES."WIFI_SNR_2_split" IS NULL OR RAWATTRIBUTES."MAXTX_2_split" IS NULL OR RAWATTRIBUTES."MAXRX_2_split" IS NULL OR RAWATTRIBUTES."WIFI_TX_2_split" IS NULL OR RAWATTRIBUTES."WIFI_RX_2_split" IS NULL OR RAWATTRIBUTES."WIFIRetransCount2_split" IS NULL OR RAWATTRIBUTES."WIFI_ERRORSSENT_2_split" IS NULL THEN 1
                ELSE greatest(len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')), len(string_split(RAWATTRIBUTES."5GRSSI_split", ',')), len(string_split(RAWATTRIBUTES."WIFI_CW_2_split", ',')), len(string_split(RAWATTRIBUTES."NF_2_split", ',')), len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split", ',')), len(string_split(RAWATTRIBUTES."WIFI_SNR_2_split", ',')), len(string_split(RAWATTRIBUTES."MAXTX_2_split", ',')), len(string_split(RAWATTRIBUTES."MAXRX_2_split", ',')), len(string_split(RAWATTRIBUTES."WIFI_TX_2_split", ',')), len(string_split(RAWATTRIBUTES."WIFI_RX_2_split", ',')), len(string_split(RAWATTRIBUTES."WIFIRetransCount2_split", ',')), len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_2_split", ','))) END) AS BIGINT) AS reboot
FROM gateway_reports WHERE received_hour >= TIMESTAMPTZ '2026-05-05 08:00:00+00' AND received_hour < TIMESTAMPTZ '2026-05-05 09:00:00+00'
GROUP BY ALL
