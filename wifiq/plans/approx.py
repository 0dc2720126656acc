"""Approximate fleet summaries: sketches that stay cheap for the whole fleet.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind percentile_approx; both merge partial sketches before the shuffle, so
their memory per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.functions.text import gateway_model
from wifiq.functions.timeutil import utc_date
from wifiq.operators import telemetry as tm
from wifiq.plans.analytics import CLIENT_MAC_LISTS, listed_macs
from wifiq.sources import tables as tb

# Relative standard deviation of the distinct-count sketch (about 2^14 registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.1, 0.5, 0.9)
HEAVY_SHARE = 0.001


def approx_distinct_clients_by_model_of(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    macs = reports.select(
        gateway_model(tm.dev("firmwareVersion")).alias("GW_MODEL"),
        utc_date("received_hour").alias("day"),
        F.inline(listed_macs(CLIENT_MAC_LISTS)),
    )
    return macs.groupBy("GW_MODEL", "day").agg(F.approx_count_distinct("mac", rsd).alias("approx_clients"))


def approx_rssi_quantiles_by_band_of(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = history.where((F.col("client_type") == "connected_client") & F.col("rssi").isNotNull())
    q = F.percentile_approx("rssi", list(QUANTILES), accuracy)
    return rows.groupBy("GW_MODEL", "tag").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "GW_MODEL", "tag", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_heavy_clients_of(history: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Clients carrying at least `share` of all packets.

    Per-MAC sums are pre-aggregated on every task before the shuffle, which
    makes the exact answer as cheap as a sketch here; the fleet total is one
    scalar aggregate over those sums.  The result is exact, which is within
    any error bound an approximate list allows.
    """
    per_mac = history.groupBy("clientMac").agg(F.sum("packets_sent").alias("approx_usage"))
    total = per_mac.agg(F.sum("approx_usage")).first()[0]
    if total is None or total <= 0:
        return per_mac.where(F.lit(False)).select("clientMac", "approx_usage", F.lit(0.0).alias("share"))
    return per_mac.where(F.col("approx_usage") >= F.lit(share * total)).select(
        "clientMac", "approx_usage", (F.col("approx_usage") / F.lit(float(total))).alias("share")
    )


def approx_distinct_clients_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct client MACs per hardware family and day."""
    return approx_distinct_clients_by_model_of(tb.gateway_reports(spark, root))


def approx_rssi_quantiles_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th RSSI percentiles per family and band."""
    return approx_rssi_quantiles_by_band_of(tb.client_hour_history(spark, root))


def approx_heavy_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients that carry at least 0.1% of all Wi-Fi traffic."""
    return approx_heavy_clients_of(tb.client_hour_history(spark, root))
