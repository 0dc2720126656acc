"""Declared schemas of the inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()


def _strings(names):
    return [T.StructField(n, S) for n in names]


# Comma-packed list fields of one band, in the order metrics are zipped.
# The 6 GHz retransmission and error lists carry suffix 17 like the others.
BAND_LISTS: dict[str, dict[str, str]] = {
    "2G": {
        "clientMac": "2GclientMac_split",
        "rssi": "2GRSSI_split",
        "channel_width": "WIFI_CW_1_split",
        "noise": "NF_1_split",
        "packets_sent": "WIFI_PACKETSSENTCLIENTS_1_split",
        "snr": "WIFI_SNR_1_split",
        "maxtx": "MAXTX_1_split",
        "maxrx": "MAXRX_1_split",
        "tx": "WIFI_TX_1_split",
        "rx": "WIFI_RX_1_split",
        "retransmissions": "WIFIRetransCount1_split",
        "errorsent": "WIFI_ERRORSSENT_1_split",
    },
    "5G": {
        "clientMac": "5GclientMac_split",
        "rssi": "5GRSSI_split",
        "channel_width": "WIFI_CW_2_split",
        "noise": "NF_2_split",
        "packets_sent": "WIFI_PACKETSSENTCLIENTS_2_split",
        "snr": "WIFI_SNR_2_split",
        "maxtx": "MAXTX_2_split",
        "maxrx": "MAXRX_2_split",
        "tx": "WIFI_TX_2_split",
        "rx": "WIFI_RX_2_split",
        "retransmissions": "WIFIRetransCount2_split",
        "errorsent": "WIFI_ERRORSSENT_2_split",
    },
    "6G": {
        "clientMac": "6GclientMac_split",
        "rssi": "6GRSSI_split",
        "channel_width": "WIFI_CW_17_split",
        "noise": "NF_3_split",
        "packets_sent": "WIFI_PACKETSSENTCLIENTS_17_split",
        "snr": "WIFI_SNR_17_split",
        "maxtx": "MAXTX_17_split",
        "maxrx": "MAXRX_17_split",
        "tx": "WIFI_TX_17_split",
        "rx": "WIFI_RX_17_split",
        "retransmissions": "WIFIRetransCount17_split",
        "errorsent": "WIFI_ERRORSSENT_17_split",
    },
}
# The 6 GHz metrics that the client-hour table stores as 0 instead of parsing.
SIXG_ZEROED = ("packets_sent", "snr", "maxtx", "maxrx", "retransmissions", "errorsent")
# The 6 GHz lists that are zipped (the others are ignored).
SIXG_ZIPPED = ("clientMac", "channel_width", "rssi", "noise", "tx", "rx")

POD_LISTS: dict[str, tuple[str, str]] = {
    "2G": ("2GPodMac_split", "2GPodRSSI_split"),
    "5G": ("5GPodMac_split", "5GPodRSSI_split"),
}
UTILIZATION = {
    "2G": "Wifi_2G_utilization_split",
    "5G": "Wifi_5G_utilization_split",
    "6G": "Wifi_6G_utilization_split",
}
CLIENT_COUNTS = {
    "2G": "Total_2G_clients_split",
    "5G": "Total_5G_clients_split",
    "6G": "Total_6G_clients_split",
}

# The 64 attributes of a gateway report, in stored order.
RAW_ATTRIBUTES = [
    "AccountId",
    "Wifi_2G_utilization_split", "Wifi_5G_utilization_split", "Wifi_6G_utilization_split",
    "Total_2G_clients_split", "Total_5G_clients_split", "Total_6G_clients_split",
    *BAND_LISTS["2G"].values(),
    *BAND_LISTS["5G"].values(),
    *BAND_LISTS["6G"].values(),
    "2GPodMac_split", "2GPodRSSI_split", "5GPodMac_split", "5GPodRSSI_split",
    "WIFI_REC_1_split", "WIFI_REC_2_split",
    "WIFI_ERROR_Diag3DataCorrupt", "LoadAvg_split", "thermal_ChipTemp_split",
    "thermal_fanspeed_split", "UPTIME_split", "WIFI_INFO_clientdisconnect",
    "rdkb_rebootreason_split", "CMTSMAC_split", "mem_syseventd",
    "2GPODSSID_split", "5GPODSSID_split", "UPDays_split",
    "CWconfig_3_split", "6GSSID_split", "WifiTemp_6G_split",
]

GATEWAY_DEVICE = T.StructType(_strings(
    ["accountSourceId", "deviceSourceId", "firmwareVersion", "make", "model", "postalCode"]
))
EVENT = T.StructType([T.StructField("eventCode", S), T.StructField("eventCount", L)])

GATEWAY_REPORTS = T.StructType([
    T.StructField("device", GATEWAY_DEVICE),
    T.StructField("RAWATTRIBUTES", T.StructType(_strings(RAW_ATTRIBUTES))),
    T.StructField("RDKBEVENTS", T.ArrayType(EVENT)),
    T.StructField("received_hour", TS),
])

DEVICE_ENTRY = T.StructType([
    T.StructField("mac", S),
    T.StructField("deviceType", S),
    T.StructField("deviceModel", S),
    T.StructField("interfaceName", S),
    T.StructField("streamingDevice", T.BooleanType()),
    T.StructField("brand", S),
])
CPE_DEVICE_EVENTS = T.StructType([
    T.StructField("device", T.StructType(_strings(["accountSourceId", "deviceSourceId"]))),
    T.StructField("deviceData", T.ArrayType(DEVICE_ENTRY)),
    T.StructField("received_date", T.DateType()),
])

MODEM_TIER_DAILY = T.StructType([
    T.StructField("CM_MAC_ADDR", S),
    T.StructField("TIER", S),
    T.StructField("event_date", T.DateType()),
])

# Gateway identity G, in stored order; the household H is G without model.
GATEWAY_KEYS = ["accountSourceId", "deviceSourceId", "AccountId", "GW_MODEL", "make",
                "postalCode", "model"]
HOUSEHOLD_KEYS = GATEWAY_KEYS[:6]
IDENTITY_KEYS = ["accountSourceId", "deviceSourceId", "AccountId"]
PROFILE_KEYS = GATEWAY_KEYS + ["clientMac", "total_clients"]

CLIENT_HOUR = T.StructType(
    [T.StructField(n, S) for n in GATEWAY_KEYS]
    + [
        T.StructField("clientMac", S),
        T.StructField("received_hour", TS),
        T.StructField("rssi", D),
        T.StructField("channel_width", S),
        T.StructField("noise", D),
        T.StructField("packets_sent", D),
        T.StructField("snr", INT),
        T.StructField("maxtx", D),
        T.StructField("maxrx", D),
        T.StructField("tx", D),
        T.StructField("rx", D),
        T.StructField("errorsent", D),
        T.StructField("rapid_reconnects_count", L),
        T.StructField("retransmissions", D),
        T.StructField("eventcode", S),
        T.StructField("eventCount", L),
        T.StructField("channel_utilization", D),
        T.StructField("tag", S),
        T.StructField("diag3datacorrupt_error", S),
        T.StructField("loadavg_split", S),
        T.StructField("reboot", L),
        T.StructField("thermal_chiptemp_split", S),
        T.StructField("thermal_fanspeed_split", S),
        T.StructField("uptime_split", S),
        T.StructField("wifi_info_clientdisconnect", S),
        T.StructField("total_clients", D),
        T.StructField("client_type", S),
        T.StructField("deviceType", S),
        T.StructField("deviceModel", S),
        T.StructField("streamingDevice", T.BooleanType()),
        T.StructField("brand", S),
    ]
)
CLIENT_HOUR_COLUMNS = [f.name for f in CLIENT_HOUR.fields]

DEVICES = T.StructType([
    T.StructField("accountSourceId", S),
    T.StructField("deviceSourceId", S),
    *DEVICE_ENTRY.fields,
    T.StructField("received_date", T.DateType()),
])

SCORE_COLUMNS = [
    *HOUSEHOLD_KEYS, "clientMac", "rssi", "channel_width", "noise", "usage", "snr", "maxtx",
    "tx", "maxrx", "retransmissions", "channel_utilization", "tag", "reboot", "total_clients",
    "client_type", "deviceType", "deviceModel", "streamingDevice", "brand",
    "WIFI_HAPPINESS_INDEX", "HOUSEHOLD_HAPPINESS_INDEX", "received_hour",
]

INPUT_SCHEMAS = {
    "gateway_reports": GATEWAY_REPORTS,
    "cpe_device_events": CPE_DEVICE_EVENTS,
    "modem_tier_daily": MODEM_TIER_DAILY,
    "client_hour_history": CLIENT_HOUR,
}
