"""Flattening hourly gateway reports.

A gateway report packs one entry per client into comma-separated lists that
are aligned by position.  Instead of exploding every band separately and
joining the bands back together (which multiplies rows), each report is
turned into one array of uniform entry structs for all bands, filtered and
expanded by a single generator.  Gateway-hour facts are plain aggregates with
map-side partial aggregation, joined back on the gateway-hour key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiq.config import DEFAULT_FLATTEN, FlattenConfig
from wifiq.functions.text import entry_count, gateway_model, to_double, to_int
from wifiq.functions.timeutil import as_utc, hour_literal
from wifiq.operators.grouping import hash_led
from wifiq.schemas import (
    BAND_LISTS,
    CLIENT_COUNTS,
    POD_LISTS,
    SIXG_ZEROED,
    SIXG_ZIPPED,
    UTILIZATION,
)

# Gateway-hour key K.
HOUR_KEYS = ["accountSourceId", "deviceSourceId", "received_hour"]
# Text metrics of one client entry, in zip order.
ENTRY_METRICS = list(BAND_LISTS["2G"].keys())[1:]
ENTRY_TYPE = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("clientMac", T.StringType())]
    + [T.StructField(m, T.StringType()) for m in ENTRY_METRICS]
)
POD_TYPE = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("clientMac", T.StringType()),
    T.StructField("rssi", T.StringType()),
])
WIFI_ERROR_PATTERN = "%WIFI_ERROR%"


def attr(name: str) -> Column:
    """A field of the report's RAWATTRIBUTES struct (names may start with a digit)."""
    return F.col("RAWATTRIBUTES").getField(name)


def dev(name: str) -> Column:
    return F.col("device").getField(name)


def run_window(reports: DataFrame, run_at: dt.datetime, lag_hours: int = 4) -> DataFrame:
    """Reports of the hour a run at `run_at` ingests: [T - lag, T - lag + 1h).

    The bounds are literals on the stored column, so they reach the Parquet
    scan as pushed filters and prune partitions.
    """
    start = as_utc(run_at) - dt.timedelta(hours=lag_hours)
    return reports.where(
        (F.col("received_hour") >= hour_literal(start))
        & (F.col("received_hour") < hour_literal(start + dt.timedelta(hours=1)))
    )


def require_account(reports: DataFrame) -> DataFrame:
    """Reports without an account never reach the client tables."""
    return reports.where(dev("accountSourceId").isNotNull())


def gateway_columns() -> list[Column]:
    """The report's identity as top-level columns (gateway identity G and K)."""
    return [
        dev("accountSourceId").alias("accountSourceId"),
        dev("deviceSourceId").alias("deviceSourceId"),
        attr("AccountId").alias("AccountId"),
        gateway_model(dev("firmwareVersion")).alias("GW_MODEL"),
        dev("make").alias("make"),
        dev("postalCode").alias("postalCode"),
        dev("model").alias("model"),
        F.col("received_hour"),
    ]


def _empty(element_type: T.DataType) -> Column:
    return F.array_repeat(F.lit(None).cast(element_type), 0)


def band_entries(band: str, cfg: FlattenConfig = DEFAULT_FLATTEN) -> Column:
    """All positions of one band's zipped lists, as ENTRY_TYPE structs.

    A NULL list makes the whole zip NULL, which drops the band for the
    report (unless cfg.null_list_as_empty, where only a NULL MAC list does);
    shorter lists are padded with NULL.  For 6 GHz only MAC, width, RSSI,
    noise and rates are zipped; the other metrics are stored as 0 unless
    cfg.parse_6g_metrics.
    """
    lists = BAND_LISTS[band]
    zipped = [m for m in lists if band != "6G" or cfg.parse_6g_metrics or m in SIXG_ZIPPED]

    def split(m: str) -> Column:
        parts = F.split(attr(lists[m]), ",")
        if cfg.null_list_as_empty and m != "clientMac":
            parts = F.coalesce(parts, F.array().cast("array<string>"))
        return parts.alias(m)

    z = F.arrays_zip(*[split(m) for m in zipped])

    def to_entry(e: Column) -> Column:
        fields = [F.lit(band).alias("tag"), e["clientMac"].alias("clientMac")]
        for m in ENTRY_METRICS:
            fields.append((e[m] if m in zipped else F.lit("0")).alias(m))
        return F.struct(*fields)

    return F.coalesce(F.transform(z, to_entry), _empty(ENTRY_TYPE))


def pod_entries(band: str) -> Column:
    mac_list, rssi_list = POD_LISTS[band]
    z = F.arrays_zip(
        F.split(attr(mac_list), ",").alias("clientMac"), F.split(attr(rssi_list), ",").alias("rssi")
    )
    entry = F.transform(
        z, lambda e: F.struct(F.lit(band).alias("tag"), e["clientMac"].alias("clientMac"), e["rssi"].alias("rssi"))
    )
    return F.coalesce(entry, _empty(POD_TYPE))


def _kept(entries: Column) -> Column:
    return F.filter(entries, lambda e: e["clientMac"].isNotNull() & (e["clientMac"] != ""))


def all_client_entries(bands=("2G", "5G", "6G"), cfg: FlattenConfig = DEFAULT_FLATTEN) -> Column:
    """Kept client entries of every band of a report, in one array."""
    return _kept(F.concat(*[band_entries(b, cfg) for b in bands]))


def all_pod_entries() -> Column:
    return _kept(F.concat(pod_entries("2G"), pod_entries("5G")))


def client_entries(reports: DataFrame, extra: list[Column] | None = None,
                   cfg: FlattenConfig = DEFAULT_FLATTEN) -> DataFrame:
    """One row per kept client entry: report identity, tag, MAC and text metrics."""
    return reports.select(*gateway_columns(), *(extra or []), F.inline(all_client_entries(cfg=cfg)))


def pod_rows(reports: DataFrame) -> DataFrame:
    """One row per kept mesh-extender entry."""
    return reports.select(*gateway_columns(), F.inline(all_pod_entries()))


def wifi_errors() -> Column:
    """The report's events whose code matches %WIFI_ERROR% (case-sensitive, '_' any char)."""
    return F.filter(F.col("RDKBEVENTS"), lambda e: e["eventCode"].like(WIFI_ERROR_PATTERN))


def reboot_weight(cfg: FlattenConfig = DEFAULT_FLATTEN) -> Column:
    """How often a rebooting report counts: once per zipped 5 GHz client position.

    With any of the twelve 5 GHz lists NULL the zip is NULL and the report
    counts once.
    """
    sizes = [F.array_size(F.split(attr(c), ",")) for c in BAND_LISTS["5G"].values()]
    any_null = F.lit(False)
    for c in BAND_LISTS["5G"].values():
        any_null = any_null | attr(c).isNull()
    weight = F.when(any_null, F.lit(1)).otherwise(F.greatest(*sizes))
    if cfg.reboot_once_per_report:
        weight = F.lit(1)
    return F.when(attr("rdkb_rebootreason_split").isNotNull(), weight).otherwise(F.lit(0)).cast("bigint")


def report_total_clients() -> Column:
    """Sum of the three reported client counts, NULL or non-numeric as 0."""
    total = F.lit(0.0)
    for c in CLIENT_COUNTS.values():
        total = total + F.coalesce(to_double(attr(c)), F.lit(0.0))
    return total


HEALTH_FIELDS = {
    "diag3datacorrupt_error": "WIFI_ERROR_Diag3DataCorrupt",
    "loadavg_split": "LoadAvg_split",
    "thermal_chiptemp_split": "thermal_ChipTemp_split",
    "thermal_fanspeed_split": "thermal_fanspeed_split",
    "uptime_split": "UPTIME_split",
    "wifi_info_clientdisconnect": "WIFI_INFO_clientdisconnect",
}


def gateway_hour_facts(reports: DataFrame, cfg: FlattenConfig = DEFAULT_FLATTEN) -> DataFrame:
    """Everything the client rows of a gateway-hour share, one row per K.

    Independent maxima over the hour's reports; text maxima are lexical.
    NULL key values group together.
    """
    errors = wifi_errors()
    return (
        reports.select(
            dev("accountSourceId").alias("accountSourceId"),
            dev("deviceSourceId").alias("deviceSourceId"),
            "received_hour",
            attr("AccountId").alias("AccountId"),
            *[attr(src).alias(name) for name, src in HEALTH_FIELDS.items()],
            *[attr(UTILIZATION[b]).alias(f"util_{b}") for b in UTILIZATION],
            entry_count(attr("WIFI_REC_1_split")).alias("rec1"),
            entry_count(attr("WIFI_REC_2_split")).alias("rec2"),
            F.array_size(errors).alias("n_errors"),
            F.array_max(F.transform(errors, lambda e: e["eventCode"])).alias("err_code"),
            F.array_max(F.transform(errors, lambda e: e["eventCount"])).alias("err_count"),
            reboot_weight(cfg).alias("reboot_w"),
            report_total_clients().alias("report_total"),
        )
        .groupBy(*hash_led(HOUR_KEYS))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.max("AccountId").alias("AccountId"),
            *[F.max(n).alias(n) for n in HEALTH_FIELDS],
            *[to_double(F.max(f"util_{b}")).alias(f"util_{b.lower()}") for b in UTILIZATION],
            F.sum("rec1").cast("bigint").alias("WIFI_REC_1_COUNT"),
            F.sum("rec2").cast("bigint").alias("WIFI_REC_2_COUNT"),
            F.sum(F.coalesce("n_errors", F.lit(0))).alias("n_errors"),
            F.max("err_code").alias("eventCode"),
            F.max("err_count").alias("eventCount"),
            F.sum("reboot_w").cast("bigint").alias("reboot"),
            F.max("report_total").alias("total_clients"),
        )
        .drop("_kh")
    )


SIGNAL_METRICS = ["rssi", "noise", "packets_sent", "channel_width", "snr", "maxtx", "maxrx", "tx", "rx"]


def _text_max(name: str, cfg: FlattenConfig) -> Column:
    """Largest raw text parsed afterwards, or with the switch the largest number."""
    if cfg.numeric_max:
        return F.max(to_double(name))
    return to_double(F.max(name))


def client_metric_aggregates(with_counters: bool = True, cfg: FlattenConfig = DEFAULT_FLATTEN) -> list[Column]:
    """Aggregates that de-duplicate client entries of one gateway-hour.

    RSSI, noise and packets take the largest raw text (so '-80' beats
    '-45') and are parsed afterwards, as the hourly job always has; the other
    metrics are parsed first and compared as numbers.  with_counters adds
    errors sent and retransmissions.
    """
    aggs = [
        _text_max("rssi", cfg).alias("rssi"),
        _text_max("noise", cfg).alias("noise"),
        _text_max("packets_sent", cfg).alias("packets_sent"),
        F.max("channel_width").alias("channel_width"),
        F.max(to_int("snr")).alias("snr"),
        F.max(to_double("maxtx")).alias("maxtx"),
        F.max(to_double("maxrx")).alias("maxrx"),
        F.max(to_double("tx")).alias("tx"),
        F.max(to_double("rx")).alias("rx"),
    ]
    if with_counters:
        aggs += [
            F.max(to_double("errorsent")).alias("errorsent"),
            F.max(to_double("retransmissions")).alias("retransmissions"),
        ]
    return aggs


def client_hour_metrics(reports: DataFrame, cfg: FlattenConfig = DEFAULT_FLATTEN) -> DataFrame:
    """De-duplicated connected-client metrics per (account, gateway, MAC, band, hour)."""
    keys = ["accountSourceId", "deviceSourceId", "clientMac", "tag", "received_hour"]
    entries = client_entries(reports, cfg=cfg)
    return entries.groupBy(*hash_led(keys)).agg(*client_metric_aggregates(False, cfg)).select(
        *keys, *SIGNAL_METRICS
    )


def pod_hour_rssi(reports: DataFrame, cfg: FlattenConfig = DEFAULT_FLATTEN) -> DataFrame:
    """Strongest reported signal per pod, band and gateway-hour.

    2G pods survive only in gateway-hours that also list a 5G pod, as the
    hourly job joins them onto the 5G pods.
    """
    keys = ["accountSourceId", "deviceSourceId", "clientMac", "tag", "received_hour"]
    rows = reports.select(
        dev("accountSourceId").alias("accountSourceId"),
        dev("deviceSourceId").alias("deviceSourceId"),
        "received_hour",
        F.inline(all_pod_entries()),
    )
    pods = rows.groupBy(*hash_led(keys)).agg(_text_max("rssi", cfg).alias("rssi")).drop("_kh")
    if not cfg.keep_lone_2g_pods:
        pods = with_pod_rule(pods)
    return pods.select(*keys, "rssi", F.lit("pod").alias("client_type"))


def with_pod_rule(pods: DataFrame, hour_keys=HOUR_KEYS) -> DataFrame:
    """Drop 2G pod rows of gateway-hours that have no 5G pod row."""
    has5 = F.max((F.col("tag") == "5G").cast("int")).over(Window.partitionBy(*hour_keys))
    return pods.withColumn("_has5", has5).where((F.col("tag") == "5G") | (F.col("_has5") == 1)).drop("_has5")
