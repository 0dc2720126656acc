"""The hourly jobs and the per-run views of their steps.

Each job takes DataFrames and parameters and returns its result; the
`run_*` functions also write the staging table and merge the run into
history.  The functions named after a result take (spark, tables folder) and
read the inputs themselves.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.config import DEFAULT_RUN, RunConfig
from wifiq.functions.text import finite_decimal, norm_mac
from wifiq.functions.timeutil import as_date, run_instant, utc_date
from wifiq.operators import clients as cl
from wifiq.operators import devices as dv
from wifiq.operators import telemetry as tm
from wifiq.operators.household import score_detail, score_report
from wifiq.operators.profiles import trailing_window
from wifiq.operators.wide import WIDE_COLUMNS, wide_hourly
from wifiq.schemas import CLIENT_HOUR_COLUMNS, SCORE_COLUMNS
from wifiq.sources import sinks
from wifiq.sources import tables as tb

DEFAULT_RUN_DATE = dt.date(2026, 5, 5)
DEFAULT_RUN_HOUR = 12
DEFAULT_SCORE_AT = dt.datetime(2026, 5, 2, 0, tzinfo=dt.timezone.utc)


def run_reports(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, hour=DEFAULT_RUN_HOUR,
                cfg: RunConfig = DEFAULT_RUN, with_account: bool = True) -> DataFrame:
    """Reports the run at run_date hour:00 ingests (hour T - lag)."""
    reports = tm.run_window(tb.gateway_reports(spark, root), run_instant(run_date, hour), cfg.lag_hours)
    return tm.require_account(reports) if with_account else reports


# ---- steps of the flatten and unify jobs, per run window -------------------

def client_hour_metrics(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated connected-client metrics of the run window."""
    return tm.client_hour_metrics(run_reports(spark, root))


def pod_hour_rssi(spark: SparkSession, root: str) -> DataFrame:
    """Each pod's strongest signal per band and gateway-hour of the run window."""
    return tm.pod_hour_rssi(run_reports(spark, root))


def stack_clients_and_pods(spark: SparkSession, root: str) -> DataFrame:
    """Clients then pods of the run window in one long table."""
    reports = run_reports(spark, root)
    return cl.stack_clients_and_pods(tm.client_hour_metrics(reports), tm.pod_hour_rssi(reports))


def gateway_hour_clients(spark: SparkSession, root: str) -> DataFrame:
    """Reports per gateway-hour and the largest reported total of clients."""
    facts = tm.gateway_hour_facts(run_reports(spark, root))
    return facts.select(*tm.HOUR_KEYS, "reports", "total_clients")


def gateway_hour_facts(spark: SparkSession, root: str) -> DataFrame:
    """Health fields and per-band utilization of each gateway-hour."""
    facts = tm.gateway_hour_facts(run_reports(spark, root))
    return facts.select(
        *tm.HOUR_KEYS, "AccountId", *tm.HEALTH_FIELDS, "util_2g", "util_5g", "util_6g"
    )


def reconnect_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rapid reconnects per gateway-hour, reports without an account included."""
    facts = tm.gateway_hour_facts(run_reports(spark, root, with_account=False))
    return facts.select(*tm.HOUR_KEYS, "WIFI_REC_1_COUNT", "WIFI_REC_2_COUNT")


def reboot_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Reboot count per gateway-hour, weighted by 5 GHz client positions."""
    facts = tm.gateway_hour_facts(run_reports(spark, root, with_account=False))
    return facts.select(*tm.HOUR_KEYS, "reboot")


def gateway_hour_errors(spark: SparkSession, root: str) -> DataFrame:
    """Largest Wi-Fi error code and count per gateway-hour, taken independently."""
    facts = tm.gateway_hour_facts(run_reports(spark, root, with_account=False))
    return facts.where(F.col("n_errors") > 0).select(*tm.HOUR_KEYS, "eventCode", "eventCount")


def client_entries_per_band(spark: SparkSession, root: str) -> DataFrame:
    """Client entries and numeric RSSI entries per gateway-hour and band."""
    entries = tm.client_entries(run_reports(spark, root))
    return entries.groupBy("accountSourceId", "deviceSourceId", "received_hour", "tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(finite_decimal("rssi")).alias("rssi_numeric"),
    )


def client_inventory_enrichment(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                                hour=DEFAULT_RUN_HOUR, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Inventory labels for each client of the run window, by upper-cased MAC."""
    keys = ["accountSourceId", "deviceSourceId", "clientMac", "tag", "received_hour"]
    clients = tm.client_entries(run_reports(spark, root, run_date, hour, cfg)).select(*keys).distinct()
    clients = clients.withColumn("lookup_mac", F.upper("clientMac"))
    snap = dv.snapshot_of(tb.cpe_device_events(spark, root), run_date, cfg.inventory_lag_days)
    dim = dv.device_dimension(dv.flatten_devices(snap))
    out = dv.enrich_clients(clients, dim, F.col("lookup_mac"))
    return out.select(*keys, "lookup_mac", *dv.LABELS)


def service_tier_enrichment(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                            hour=DEFAULT_RUN_HOUR, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Highest service tier of each run-window gateway, two days before the run date."""
    gateways = (
        run_reports(spark, root, run_date, hour, cfg)
        .select(F.col("device.deviceSourceId").alias("deviceSourceId"))
        .where(F.col("deviceSourceId").isNotNull())
        .distinct()
    )
    day = as_date(run_date) - dt.timedelta(days=cfg.tier_lag_days)
    tiers = dv.tier_lookup(tb.modem_tier_daily(spark, root), day).select(
        F.col("deviceSourceId").alias("_mac"), "tier"
    )
    return gateways.join(tiers, gateways["deviceSourceId"] == tiers["_mac"], "left").select(
        "deviceSourceId", "tier"
    )


def device_inventory_snapshot(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                              cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One row per device listed in the snapshots dated run_date - 3 days."""
    snap = dv.snapshot_of(tb.cpe_device_events(spark, root), run_date, cfg.inventory_lag_days)
    return dv.flatten_devices(snap)


def device_dimension_daily(spark: SparkSession, root: str) -> DataFrame:
    """Largest label per inventory MAC (as written) and snapshot date."""
    return dv.device_dimension(dv.flatten_devices(tb.cpe_device_events(spark, root)))


def inventory_mac_match(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """How many telemetry client MACs find an inventory record three days earlier."""
    reports = tb.gateway_reports(spark, root)
    macs = reports.select(
        _run_date_of("received_hour", cfg.lag_hours).alias("run_date"),
        F.explode(F.concat(*[
            F.coalesce(F.split(tm.attr(c), ","), F.array().cast("array<string>"))
            for c in ("2GclientMac_split", "5GclientMac_split", "6GclientMac_split")
        ])).alias("mac"),
    ).where(F.col("mac").isNotNull() & (F.col("mac") != ""))
    clients = macs.select("run_date", "mac").distinct()
    inv = (
        tb.cpe_device_events(spark, root)
        .select(F.date_add("received_date", cfg.inventory_lag_days).alias("run_date"),
                F.explode("deviceData.mac").alias("mac"))
        .where(F.col("mac").isNotNull())
    )
    exact = inv.select(F.col("run_date").alias("_d"), F.col("mac").alias("_m"), F.lit(True).alias("_hit")).distinct()
    normed = inv.select(F.col("run_date").alias("_nd"), norm_mac("mac").alias("_n"),
                        F.lit(True).alias("_nhit")).distinct()
    c = clients.withColumn("nmac", norm_mac("mac"))
    c = c.join(exact, (c["run_date"] == exact["_d"]) & (c["mac"] == exact["_m"]), "left")
    c = c.join(normed, (c["run_date"] == normed["_nd"]) & (c["nmac"] == normed["_n"]), "left")
    return c.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("_hit"), 1)).alias("exact"),
        F.count_distinct("nmac").alias("normalized_clients"),
        F.count_distinct(F.when(F.col("_nhit"), F.col("nmac"))).alias("normalized"),
    )


def _run_date_of(ts: str, lag_hours: int):
    """The run date whose run ingests a report of this hour."""
    return utc_date(F.col(ts) + F.expr(f"INTERVAL {int(lag_hours)} HOURS"))


# ---- the jobs ---------------------------------------------------------------

def flatten_job(reports: DataFrame, run_at: dt.datetime, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Flatten job: one run hour of reports into the wide table."""
    return wide_hourly(tm.require_account(tm.run_window(reports, run_at, cfg.lag_hours)), cfg.flatten)


def inventory_job(events: DataFrame, run_date, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Inventory job: the run's snapshot flattened to one row per device."""
    return dv.flatten_devices(dv.snapshot_of(events, run_date, cfg.inventory_lag_days))


def unify_job(reports: DataFrame, devices: DataFrame, run_at: dt.datetime, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Unify job: the run hour's reports and inventory into client-hour rows."""
    window = tm.require_account(tm.run_window(reports, run_at, cfg.lag_hours))
    return cl.unify_client_hour(window, dv.device_dimension(devices), cfg.lag_hours, cfg.inventory_lag_days,
                                cfg.flatten)


def score_job(history: DataFrame, run_at: dt.datetime, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Scoring job: the 28-column score table of run T."""
    detail = score_detail(trailing_window(history, run_at, cfg.score.window_hours), (), cfg.score)
    return score_report(detail, run_at)


def output_paths(out_root: str) -> dict[str, str]:
    names = ["wide_staging", "wide_history", "devices_staging", "devices_history",
             "client_hour_staging", "client_hour_history", "score_staging", "score_history"]
    return {n: os.path.join(out_root, n) for n in names}


def run_flatten(reports: DataFrame, run_at: dt.datetime, out_root: str, cfg: RunConfig = DEFAULT_RUN) -> None:
    p = output_paths(out_root)
    sinks.replace_table(flatten_job(reports, run_at, cfg), p["wide_staging"], WIDE_COLUMNS)
    staged = reports.sparkSession.read.parquet(p["wide_staging"])
    sinks.replace_partitions(staged, p["wide_history"], "received_hour", WIDE_COLUMNS)


def run_inventory(events: DataFrame, run_date, out_root: str, cfg: RunConfig = DEFAULT_RUN) -> None:
    p = output_paths(out_root)
    sinks.replace_table(inventory_job(events, run_date, cfg), p["devices_staging"])
    staged = events.sparkSession.read.parquet(p["devices_staging"])
    sinks.replace_partitions(staged, p["devices_history"], "received_date")


def run_unify(reports: DataFrame, devices: DataFrame, run_at: dt.datetime, out_root: str,
              cfg: RunConfig = DEFAULT_RUN) -> None:
    p = output_paths(out_root)
    sinks.replace_table(unify_job(reports, devices, run_at, cfg), p["client_hour_staging"], CLIENT_HOUR_COLUMNS)
    staged = reports.sparkSession.read.parquet(p["client_hour_staging"])
    sinks.replace_partitions(staged, p["client_hour_history"], "received_hour", CLIENT_HOUR_COLUMNS)


def run_score(history: DataFrame, run_at: dt.datetime, out_root: str, cfg: RunConfig = DEFAULT_RUN) -> None:
    p = output_paths(out_root)
    sinks.replace_table(score_job(history, run_at, cfg), p["score_staging"], SCORE_COLUMNS)
    staged = history.sparkSession.read.parquet(p["score_staging"])
    sinks.replace_partitions(staged, p["score_history"], "received_hour", SCORE_COLUMNS)
