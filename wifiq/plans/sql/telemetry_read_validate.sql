-- Per hour: reports, exact repeats and rows failing basic checks.
WITH s AS (
  SELECT received_hour, count(*) AS reports,
    count(*) FILTER (WHERE device.accountSourceId IS NULL) AS null_account,
    count(*) FILTER (WHERE device.deviceSourceId IS NULL) AS null_gateway,
    count(*) FILTER (WHERE device.firmwareVersion IS NULL
      OR substr(device.firmwareVersion, 1, 6) NOT IN ('TG3482', 'CGM414', 'CGM433', 'TG4482', 'CGM498')) AS unknown_family,
    count(*) FILTER (WHERE (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."2GRSSI_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."2GRSSI_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_CW_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_CW_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."NF_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."NF_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_SNR_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_SNR_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."MAXTX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXTX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."MAXRX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXRX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_TX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_TX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_RX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_RX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFIRetransCount1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFIRetransCount1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_ERRORSSENT_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."5GRSSI_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."5GRSSI_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_CW_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_CW_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."NF_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."NF_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_SNR_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_SNR_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."MAXTX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXTX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."MAXRX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXRX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_TX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_TX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_RX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_RX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFIRetransCount2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFIRetransCount2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_ERRORSSENT_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."6GRSSI_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."6GRSSI_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_CW_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_CW_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."NF_3_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."NF_3_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_SNR_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_SNR_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."MAXTX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXTX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."MAXRX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXRX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_TX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_TX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_RX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_RX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFIRetransCount17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFIRetransCount17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))
      OR (RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."WIFI_ERRORSSENT_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ',')))) AS misaligned
  FROM gateway_reports GROUP BY 1
),
dup AS (
  SELECT received_hour, sum(n - 1) AS exact_repeats
  FROM (SELECT received_hour, count(*) AS n FROM gateway_reports GROUP BY device, RAWATTRIBUTES, RDKBEVENTS, received_hour)
  GROUP BY 1
)
SELECT s.received_hour, reports, CAST(coalesce(exact_repeats, 0) AS BIGINT) AS exact_repeats,
  null_account, null_gateway, unknown_family, misaligned
FROM s LEFT JOIN dup ON s.received_hour = dup.received_hour
