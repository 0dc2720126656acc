-- Reports and listed client MACs per gateway and hour.
SELECT device.deviceSourceId AS deviceSourceId, received_hour, count(*) AS reports,
  CAST(sum(coalesce(len(list_filter(string_split(RAWATTRIBUTES."2GclientMac_split", ','), lambda x: x <> '')), 0)
    + coalesce(len(list_filter(string_split(RAWATTRIBUTES."5GclientMac_split", ','), lambda x: x <> '')), 0)
    + coalesce(len(list_filter(string_split(RAWATTRIBUTES."6GclientMac_split", ','), lambda x: x <> '')), 0)) AS BIGINT)
    AS client_entries
FROM gateway_reports GROUP BY ALL
