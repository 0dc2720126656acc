"""Device inventory and service tier analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.functions.text import norm_mac, row_digest
from wifiq.plans.analytics import CLIENT_MAC_LISTS, listed_macs
from wifiq.schemas import POD_LISTS
from wifiq.sources import tables as tb


def _listed_devices(events: DataFrame) -> DataFrame:
    """One row per deviceData element with a MAC, tagged with its input row's id.

    The id lets a count treat a snapshot listing a MAC twice as one snapshot
    while still counting repeated snapshot rows.
    """
    return (
        events.withColumn("_row", F.monotonically_increasing_id())
        .select(
            F.col("device.accountSourceId").alias("accountSourceId"),
            F.col("device.deviceSourceId").alias("deviceSourceId"),
            "received_date",
            "_row",
            F.inline("deviceData"),
        )
        .where(F.col("mac").isNotNull())
    )


def device_type_mix_of(events: DataFrame) -> DataFrame:
    """Distinct devices and entries per cleaned device type in the latest snapshots.

    The latest date is one scalar aggregate; filtering on it as a literal
    lets the scan skip older row groups.
    """
    latest = events.agg(F.max("received_date")).first()[0]
    if latest is None:
        latest_rows = events.where(F.lit(False))
    else:
        latest_rows = events.where(F.col("received_date") == F.lit(latest))
    devices = latest_rows.select(F.inline("deviceData")).where(F.col("mac").isNotNull())
    t = F.lower(F.trim("deviceType"))
    device_type = F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)
    return devices.groupBy(device_type.alias("device_type")).agg(
        F.count_distinct(norm_mac("mac")).alias("devices"),
        F.count(F.lit(1)).alias("entries"),
    )


def tier_change_modems_of(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy(norm_mac("CM_MAC_ADDR").alias("deviceSourceId")).agg(
        F.count_distinct("TIER").alias("tiers"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.max("TIER").alias("max_tier"),
    ).where(F.col("tiers") >= 2)


def device_label_conflicts_of(events: DataFrame) -> DataFrame:
    devices = _listed_devices(events)
    return devices.groupBy(norm_mac("mac").alias("mac"), "received_date").agg(
        F.count_distinct("deviceType").alias("types"),
        F.count_distinct("_row").alias("snapshots"),
    ).where(F.col("types") >= 2)


def inventory_snapshot_coverage_of(events: DataFrame) -> DataFrame:
    """Per snapshot date: rows, gateways, missing or empty lists, devices and exact repeats."""
    dd = F.col("deviceData")
    stats = events.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("device.deviceSourceId").alias("gateways"),
        F.count(F.when(dd.isNull(), 1)).alias("null_lists"),
        F.count(F.when(F.size(dd) == 0, 1)).alias("empty_lists"),
        F.coalesce(F.sum(F.size(F.coalesce(dd, F.array()))), F.lit(0)).cast("bigint").alias("devices"),
    )
    repeats = (
        events.groupBy("received_date", row_digest("device", "deviceData").alias("_d")).count()
        .groupBy(F.col("received_date").alias("_date"))
        .agg(F.sum(F.col("count") - 1).alias("exact_repeats"))
    )
    j = stats.join(repeats, stats["received_date"] == repeats["_date"], "left")
    return j.select(
        "received_date", "rows", "gateways", "null_lists", "empty_lists", "devices",
        F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("bigint").alias("exact_repeats"),
    )


def inventory_unseen_devices_of(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Inventory MACs that no report lists as a client or pod, under any gateway.

    Seen MACs are de-duplicated before the anti-join, so the shuffle carries
    each MAC once per task however many reports list it.
    """
    inv = _listed_devices(events).where(F.col("deviceSourceId").isNotNull()).select(
        "deviceSourceId", norm_mac("mac").alias("mac"), "received_date", "_row"
    )
    lists = {**CLIENT_MAC_LISTS, **{f"pod{b}": POD_LISTS[b][0] for b in POD_LISTS}}
    seen = reports.select(F.inline(listed_macs(lists))).select(norm_mac("mac").alias("mac")).distinct()
    unseen = inv.join(seen, "mac", "left_anti")
    return unseen.groupBy("deviceSourceId", "mac").agg(
        F.count_distinct("_row").alias("snapshots"),
        F.max("received_date").alias("last_date"),
    )


def device_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices of each type in the latest inventory snapshots."""
    return device_type_mix_of(tb.cpe_device_events(spark, root))


def tier_change_modems(spark: SparkSession, root: str) -> DataFrame:
    """Modems whose provisioned tier changed, with dates and the highest tier."""
    return tier_change_modems_of(tb.modem_tier_daily(spark, root))


def device_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """MACs whose snapshots of one date disagree on device type."""
    return device_label_conflicts_of(tb.cpe_device_events(spark, root))


def inventory_snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of the inventory feed per snapshot date."""
    return inventory_snapshot_coverage_of(tb.cpe_device_events(spark, root))


def inventory_unseen_devices(spark: SparkSession, root: str) -> DataFrame:
    """Inventory devices never seen in telemetry."""
    return inventory_unseen_devices_of(tb.cpe_device_events(spark, root), tb.gateway_reports(spark, root))

