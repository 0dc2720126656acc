-- Reports per gateway-hour, band and reason whose band lists are malformed.
WITH p AS (
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '2G' AS tag, 'null_list' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."2GclientMac_split" <> '' AND (RAWATTRIBUTES."2GRSSI_split" IS NULL OR RAWATTRIBUTES."WIFI_CW_1_split" IS NULL OR RAWATTRIBUTES."NF_1_split" IS NULL OR RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split" IS NULL OR RAWATTRIBUTES."WIFI_SNR_1_split" IS NULL OR RAWATTRIBUTES."MAXTX_1_split" IS NULL OR RAWATTRIBUTES."MAXRX_1_split" IS NULL OR RAWATTRIBUTES."WIFI_TX_1_split" IS NULL OR RAWATTRIBUTES."WIFI_RX_1_split" IS NULL OR RAWATTRIBUTES."WIFIRetransCount1_split" IS NULL OR RAWATTRIBUTES."WIFI_ERRORSSENT_1_split" IS NULL)
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '2G' AS tag, 'length_mismatch' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."2GclientMac_split" <> '' AND ((RAWATTRIBUTES."2GRSSI_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."2GRSSI_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_CW_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_CW_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."NF_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."NF_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_SNR_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_SNR_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."MAXTX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXTX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."MAXRX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXRX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_TX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_TX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_RX_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_RX_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFIRetransCount1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFIRetransCount1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_ERRORSSENT_1_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_1_split", ',')) <> len(string_split(RAWATTRIBUTES."2GclientMac_split", ','))))
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '2G' AS tag, 'bad_number' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."2GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."2GclientMac_split" <> '' AND (coalesce(len(list_filter(string_split(RAWATTRIBUTES."2GRSSI_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."NF_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_SNR_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."MAXTX_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."MAXRX_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_TX_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_RX_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFIRetransCount1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_1_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0)
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '5G' AS tag, 'null_list' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."5GclientMac_split" <> '' AND (RAWATTRIBUTES."5GRSSI_split" IS NULL OR RAWATTRIBUTES."WIFI_CW_2_split" IS NULL OR RAWATTRIBUTES."NF_2_split" IS NULL OR RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split" IS NULL OR RAWATTRIBUTES."WIFI_SNR_2_split" IS NULL OR RAWATTRIBUTES."MAXTX_2_split" IS NULL OR RAWATTRIBUTES."MAXRX_2_split" IS NULL OR RAWATTRIBUTES."WIFI_TX_2_split" IS NULL OR RAWATTRIBUTES."WIFI_RX_2_split" IS NULL OR RAWATTRIBUTES."WIFIRetransCount2_split" IS NULL OR RAWATTRIBUTES."WIFI_ERRORSSENT_2_split" IS NULL)
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '5G' AS tag, 'length_mismatch' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."5GclientMac_split" <> '' AND ((RAWATTRIBUTES."5GRSSI_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."5GRSSI_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_CW_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_CW_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."NF_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."NF_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_SNR_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_SNR_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."MAXTX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXTX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."MAXRX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXRX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_TX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_TX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_RX_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_RX_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFIRetransCount2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFIRetransCount2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_ERRORSSENT_2_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_2_split", ',')) <> len(string_split(RAWATTRIBUTES."5GclientMac_split", ','))))
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '5G' AS tag, 'bad_number' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."5GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."5GclientMac_split" <> '' AND (coalesce(len(list_filter(string_split(RAWATTRIBUTES."5GRSSI_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."NF_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_SNR_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."MAXTX_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."MAXRX_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_TX_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_RX_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFIRetransCount2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_2_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0)
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '6G' AS tag, 'null_list' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."6GclientMac_split" <> '' AND (RAWATTRIBUTES."6GRSSI_split" IS NULL OR RAWATTRIBUTES."WIFI_CW_17_split" IS NULL OR RAWATTRIBUTES."NF_3_split" IS NULL OR RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_17_split" IS NULL OR RAWATTRIBUTES."WIFI_SNR_17_split" IS NULL OR RAWATTRIBUTES."MAXTX_17_split" IS NULL OR RAWATTRIBUTES."MAXRX_17_split" IS NULL OR RAWATTRIBUTES."WIFI_TX_17_split" IS NULL OR RAWATTRIBUTES."WIFI_RX_17_split" IS NULL OR RAWATTRIBUTES."WIFIRetransCount17_split" IS NULL OR RAWATTRIBUTES."WIFI_ERRORSSENT_17_split" IS NULL)
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '6G' AS tag, 'length_mismatch' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."6GclientMac_split" <> '' AND ((RAWATTRIBUTES."6GRSSI_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."6GRSSI_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_CW_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_CW_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."NF_3_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."NF_3_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_SNR_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_SNR_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."MAXTX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXTX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."MAXRX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."MAXRX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_TX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_TX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_RX_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_RX_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFIRetransCount17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFIRetransCount17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))) OR (RAWATTRIBUTES."WIFI_ERRORSSENT_17_split" IS NOT NULL AND len(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_17_split", ',')) <> len(string_split(RAWATTRIBUTES."6GclientMac_split", ','))))
  UNION ALL
  SELECT device.deviceSourceId AS deviceSourceId, received_hour, '6G' AS tag, 'bad_number' AS reason
  FROM gateway_reports WHERE RAWATTRIBUTES."6GclientMac_split" IS NOT NULL AND RAWATTRIBUTES."6GclientMac_split" <> '' AND (coalesce(len(list_filter(string_split(RAWATTRIBUTES."6GRSSI_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."NF_3_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_PACKETSSENTCLIENTS_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_SNR_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."MAXTX_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."MAXRX_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_TX_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_RX_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFIRetransCount17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0 OR coalesce(len(list_filter(string_split(RAWATTRIBUTES."WIFI_ERRORSSENT_17_split", ','), lambda x: x <> '' AND NOT regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))), 0) > 0)
)
SELECT deviceSourceId, received_hour, tag, reason, count(*) AS reports FROM p GROUP BY ALL
