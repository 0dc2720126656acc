"""Device labels over time: versions of each device, and clients labelled as of a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.config import DEFAULT_RUN, RunConfig
from wifiq.functions.text import norm_mac
from wifiq.functions.timeutil import utc_date
from wifiq.operators.asof import as_of
from wifiq.operators.devices import LABELS
from wifiq.plans.analytics import CLIENT_MAC_LISTS, listed_macs
from wifiq.sources import tables as tb


def daily_labels(events: DataFrame) -> DataFrame:
    """The largest of each label per device and snapshot date, however its MAC is spelled."""
    devices = events.select("received_date", F.inline("deviceData")).withColumn("mac", norm_mac("mac")).where("mac <> ''")
    return devices.groupBy("mac", "received_date").agg(*[F.max(c).alias(c) for c in LABELS])


def device_label_history_of(events: DataFrame) -> DataFrame:
    """One row per device and run of snapshot dates with the same labels, valid until the next one begins.

    Dates that don't list a device end nothing, so a device's versions cover
    every day from its first snapshot on.  The window holds a device's dates,
    of which there is one row each.
    """
    by_date = Window.partitionBy("mac").orderBy("received_date")
    labels = F.struct(*LABELS)
    days = daily_labels(events).withColumn("_before", F.lag(labels).over(by_date))
    versions = days.where(F.col("_before").isNull() | ~labels.eqNullSafe(F.col("_before")))
    return versions.select(
        "mac", F.col("received_date").alias("valid_from"), F.date_sub(F.lead("received_date").over(by_date), 1).alias("valid_to"), *LABELS)


def device_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Which labels each inventory device carried from when to when."""
    return device_label_history_of(tb.cpe_device_events(spark, root))


def client_labels_as_of_of(reports: DataFrame, events: DataFrame, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Labels of every client a run ingests, from the latest snapshot known at its lookup date that lists it."""
    run_date = utc_date(F.col("received_hour") + F.expr(f"INTERVAL {int(cfg.lag_hours)} HOURS"))
    macs = reports.select(run_date.alias("run_date"), F.inline(listed_macs(CLIENT_MAC_LISTS)))
    clients = macs.select("run_date", norm_mac("mac").alias("mac")).where("mac <> ''").distinct()
    clients = clients.withColumn("_lookup_date", F.date_sub("run_date", cfg.inventory_lag_days))
    found = as_of(clients, daily_labels(events), ["mac"], "_lookup_date", "received_date")
    return found.select("run_date", F.col("mac").alias("clientMac"), F.col("received_date").alias("snapshot_date"), *LABELS)


def client_labels_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every client of every run date, labelled although its day may lack a snapshot."""
    return client_labels_as_of_of(tb.gateway_reports(spark, root), tb.cpe_device_events(spark, root))
