"""The 69-column wide hourly export.

The wide table keeps the raw list entries as text, one column per band and
metric, next to the gateway-hour facts.  It is built from the long form: each
row holds one client or pod entry in its own band's columns, with the other
bands' entry columns NULL.  Rows therefore add up per entry instead of
multiplying across bands, while grouping by band and MAC gives back the same
per-band values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiq.operators.telemetry import (
    HOUR_KEYS,
    all_client_entries,
    all_pod_entries,
    attr,
    dev,
    gateway_columns,
    reboot_weight,
    report_total_clients,
    wifi_errors,
    with_pod_rule,
)
from wifiq.config import DEFAULT_FLATTEN, FlattenConfig
from wifiq.functions.text import entry_count
from wifiq.operators.grouping import hash_led
from wifiq.schemas import BAND_LISTS, GATEWAY_KEYS, POD_LISTS

# Names of the wide columns for each band's lists; the 6 GHz width, packets,
# SNR, errors and retransmissions columns are named with 3 instead of 17.
WIDE_LIST_NAMES = {
    **{("2G", m): c for m, c in BAND_LISTS["2G"].items()},
    **{("5G", m): c for m, c in BAND_LISTS["5G"].items()},
    **{("6G", m): c for m, c in BAND_LISTS["6G"].items()},
    ("6G", "channel_width"): "WIFI_CW_3_split",
    ("6G", "packets_sent"): "WIFI_PACKETSSENTCLIENTS_3_split",
    ("6G", "snr"): "WIFI_SNR_3_split",
    ("6G", "errorsent"): "WIFI_ERRORSSENT_3_split",
    ("6G", "retransmissions"): "WIFIRetransCount3_split",
}

# Gateway fields carried as text, maxima over the gateway-hour.
WIDE_GATEWAY_TEXT = [
    "Wifi_2G_utilization_split", "Wifi_5G_utilization_split", "Wifi_6G_utilization_split",
    "WIFI_ERROR_Diag3DataCorrupt", "LoadAvg_split", "CMTSMAC_split", "mem_syseventd",
    "thermal_ChipTemp_split", "thermal_fanspeed_split", "rdkb_rebootreason_split",
    "2GPODSSID_split", "5GPODSSID_split", "UPTIME_split", "WIFI_INFO_clientdisconnect",
    "UPDays_split",
]

# Column order of the wide table as the hourly flatten job writes it.
WIDE_COLUMNS = [
    "accountSourceId", "deviceSourceId", "AccountId", "GW_MODEL", "make", "postalCode", "model",
    "2GclientMac_split", "5GclientMac_split", "6GclientMac_split",
    "2GRSSI_split", "5GRSSI_split", "6GRSSI_split",
    "WIFI_CW_1_split", "WIFI_CW_2_split", "WIFI_CW_3_split",
    "NF_1_split", "NF_2_split", "NF_3_split",
    "WIFI_PACKETSSENTCLIENTS_1_split", "WIFI_PACKETSSENTCLIENTS_2_split", "WIFI_PACKETSSENTCLIENTS_3_split",
    "WIFI_SNR_1_split", "WIFI_SNR_2_split", "WIFI_SNR_3_split",
    "MAXTX_1_split", "MAXTX_2_split", "MAXTX_17_split",
    "MAXRX_1_split", "MAXRX_2_split", "MAXRX_17_split",
    "WIFI_RX_1_split", "WIFI_RX_2_split", "WIFI_RX_17_split",
    "WIFI_TX_1_split", "WIFI_TX_2_split", "WIFI_TX_17_split",
    "WIFI_ERRORSSENT_1_split", "WIFI_ERRORSSENT_2_split", "WIFI_ERRORSSENT_3_split",
    "2GPodMac_split", "5GPodMac_split", "2GPodRSSI_split", "5GPodRSSI_split",
    "WIFIRetransCount1_split", "WIFIRetransCount2_split", "WIFIRetransCount3_split",
    "WIFI_REC_1_COUNT", "WIFI_REC_2_COUNT", "eventCode", "eventCount",
    "Wifi_2G_utilization_split", "Wifi_5G_utilization_split", "Wifi_6G_utilization_split",
    "WIFI_ERROR_Diag3DataCorrupt", "LoadAvg_split", "CMTSMAC_split", "mem_syseventd", "reboot",
    "thermal_ChipTemp_split", "thermal_fanspeed_split", "rdkb_rebootreason_split",
    "2GPODSSID_split", "5GPODSSID_split", "UPTIME_split", "WIFI_INFO_clientdisconnect",
    "UPDays_split", "Total_Clients", "received_hour",
]
ENTRY_COLUMNS = [c for c in WIDE_COLUMNS[7:47]]


def _wide_facts(reports: DataFrame, cfg: FlattenConfig) -> DataFrame:
    errors = wifi_errors()
    return (
        reports.select(
            dev("accountSourceId").alias("accountSourceId"),
            dev("deviceSourceId").alias("deviceSourceId"),
            "received_hour",
            *[attr(c).alias(c) for c in WIDE_GATEWAY_TEXT],
            entry_count(attr("WIFI_REC_1_split")).alias("rec1"),
            entry_count(attr("WIFI_REC_2_split")).alias("rec2"),
            F.array_max(F.transform(errors, lambda e: e["eventCode"])).alias("err_code"),
            F.array_max(F.transform(errors, lambda e: e["eventCount"])).alias("err_count"),
            reboot_weight(cfg).alias("reboot_w"),
            report_total_clients().alias("report_total"),
        )
        .groupBy(*hash_led(HOUR_KEYS))
        .agg(
            F.sum("rec1").cast("bigint").alias("WIFI_REC_1_COUNT"),
            F.sum("rec2").cast("bigint").alias("WIFI_REC_2_COUNT"),
            F.max("err_code").alias("eventCode"),
            F.max("err_count").alias("eventCount"),
            F.sum("reboot_w").cast("bigint").alias("reboot"),
            F.max("report_total").alias("Total_Clients"),
            *[F.max(c).alias(c) for c in WIDE_GATEWAY_TEXT],
        )
        .drop("_kh")
    )


def wide_hourly(reports: DataFrame, cfg: FlattenConfig = DEFAULT_FLATTEN) -> DataFrame:
    """The wide table for the given reports (already limited to accounts and hours).

    A report without clients keeps a row with empty entry columns, so its
    gateway's reboots, errors and health stay in the table.  2G pods count
    only in gateway-hours that list a 5G pod, unless cfg.keep_lone_2g_pods.
    """
    client_rows = reports.select(*gateway_columns(), F.inline_outer(all_client_entries(cfg=cfg)))
    cols = []
    for c in ENTRY_COLUMNS:
        found = [(b, m) for (b, m), name in WIDE_LIST_NAMES.items() if name == c]
        if found:
            b, m = found[0]
            cols.append(F.when(F.col("tag") == b, F.col(m)).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    clients = client_rows.select(*GATEWAY_KEYS, "received_hour", *cols)
    pod_rows = reports.select(*gateway_columns(), F.inline(all_pod_entries()))
    if not cfg.keep_lone_2g_pods:
        pod_rows = with_pod_rule(pod_rows)
    pcols = []
    for c in ENTRY_COLUMNS:
        band = next((b for b, (mac, rssi) in POD_LISTS.items() if c in (mac, rssi)), None)
        if band is None:
            pcols.append(F.lit(None).cast("string").alias(c))
        elif c == POD_LISTS[band][0]:
            pcols.append(F.when(F.col("tag") == band, F.col("clientMac")).alias(c))
        else:
            pcols.append(F.when(F.col("tag") == band, F.col("rssi")).alias(c))
    pods = pod_rows.select(*GATEWAY_KEYS, "received_hour", *pcols)
    macs = ["2GclientMac_split", "5GclientMac_split", "6GclientMac_split", "2GPodMac_split", "5GPodMac_split"]
    entries = (
        clients.unionByName(pods)
        .groupBy(*hash_led([*GATEWAY_KEYS, *macs, "received_hour"]))
        .agg(*[F.max(c).alias(c) for c in ENTRY_COLUMNS if c not in macs])
        .drop("_kh")
    )
    facts = _wide_facts(reports, cfg)
    f = facts.select(*[F.col(k).alias(f"_f_{k}") for k in HOUR_KEYS], *[c for c in facts.columns if c not in HOUR_KEYS])
    cond = None
    for k in HOUR_KEYS:
        c = entries[k].eqNullSafe(f[f"_f_{k}"])
        cond = c if cond is None else cond & c
    return entries.join(f, cond, "left").select(*WIDE_COLUMNS)
