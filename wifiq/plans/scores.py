"""Scoring results and their intermediate views, each as (spark, tables folder)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.config import DEFAULT_SCORE, ScoreConfig
from wifiq.functions.numeric import lower_median
from wifiq.functions.timeutil import as_utc, hour_literal, instant_range
from wifiq.operators import household as hh
from wifiq.operators import profiles as pr
from wifiq.operators import scoring as sc
from wifiq.schemas import GATEWAY_KEYS, HOUSEHOLD_KEYS, IDENTITY_KEYS, PROFILE_KEYS
from wifiq.sources import tables as tb

DEFAULT_T = dt.datetime(2026, 5, 2, 0, tzinfo=dt.timezone.utc)
DROP_T = dt.datetime(2026, 5, 3, 0, tzinfo=dt.timezone.utc)


#: Scoring with its known faults corrected: SNR and pod scales, link rates above 1, one profile per client and one modulation boundary.
CORRECTED = ScoreConfig(
    fix_xb7t_snr_bounds=True, fix_snr_fallback=True, fix_pod_scale=True, pod_range=99.0, clamp_link_rates=True,
    one_profile_per_mac=True, single_modulation_boundary=True,
)


def _window(spark: SparkSession, root: str, t: dt.datetime, cfg: ScoreConfig) -> DataFrame:
    return pr.trailing_window(tb.client_hour_history(spark, root), t, cfg.window_hours)


def profiles_at(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    return pr.client_profiles(_window(spark, root, t, cfg))


def detail_at(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    return hh.score_detail(_window(spark, root, t, cfg), (), cfg)


def clients_at(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    return hh.client_detail(pr.client_profiles(_window(spark, root, t, cfg), (), cfg.one_profile_per_mac), (), cfg)


def contributions_at(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    return hh.contributions(pr.client_profiles(_window(spark, root, t, cfg), (), cfg.one_profile_per_mac), (), cfg)


def client_profile_24h(spark: SparkSession, root: str) -> DataFrame:
    """Each client's trailing-window medians, sums and maxima."""
    return profiles_at(spark, root).select(*pr.profile_columns())


def device_class_labels(spark: SparkSession, root: str) -> DataFrame:
    """Device class from the typical receive rate, and cleaned device labels."""
    p = profiles_at(spark, root)
    return p.select(*PROFILE_KEYS, pr.device_class(F.col("med_maxrx")).alias("device_class"), *pr.clean_labels())


def band_utilization_median(spark: SparkSession, root: str) -> DataFrame:
    """Median of client median utilization per gateway identity and band."""
    p = profiles_at(spark, root).where(hh.not_null(IDENTITY_KEYS))
    return p.groupBy(*IDENTITY_KEYS, "tag").agg(lower_median("channel_utilization").alias("band_utilization"))


def utilization_score(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, the 0-1 score of its band's utilization."""
    return clients_at(spark, root).select(*PROFILE_KEYS, "tag", "norm_util")


def client_signal_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, RSSI and SNR scores against its family, band and tier floor."""
    return sc.signal_scores(profiles_at(spark, root)).select(*PROFILE_KEYS, "norm_rssi", "norm_snr")


def link_rate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, actual over maximum link rates (names swapped, no clamp)."""
    return sc.link_rate_scores(profiles_at(spark, root)).select(*PROFILE_KEYS, "norm_rx", "norm_tx")


def retransmission_and_reboot_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, share of packets not retransmitted and the reboot score."""
    return sc.retransmission_and_reboot_scores(profiles_at(spark, root)).select(
        *PROFILE_KEYS, "ret_perc", "norm_reboot"
    )


def household_usage_share(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, its share of its household gateway's packets."""
    d = clients_at(spark, root).where(hh.not_null([*IDENTITY_KEYS, "GW_MODEL"]))
    return d.select(*PROFILE_KEYS, "highest_usage", "packets_perc")


def usage_quadrant_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway, profiles per usage quadrant and the weight of each."""
    weights = hh.gateway_weights(hh.with_quadrant(clients_at(spark, root)))
    return weights.where(hh.not_null(HOUSEHOLD_KEYS)).drop("total_weights")


def client_wifi_score(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, the weighted client Wi-Fi index."""
    return clients_at(spark, root).select(*PROFILE_KEYS, "tag", "client_type", "WIFI_HAPPINESS_INDEX")


def household_wifi_score(spark: SparkSession, root: str) -> DataFrame:
    """Per household, the usage-weighted Wi-Fi score."""
    return hh.households(contributions_at(spark, root))


def score_run(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """The 28-column score table of run T."""
    return hh.score_report(hh.score_detail(_window(spark, root, t, cfg), (), cfg), t)


DETAIL_COLUMNS = [
    *PROFILE_KEYS, "tag", "client_type", "rows",
    "med_rssi", "noise", "med_snr", "med_maxtx", "med_tx", "med_maxrx", "med_rx", "channel_utilization",
    "sum_usage", "sum_retransmissions", "sum_reboot", "channel_width",
    "raw_deviceType", "raw_deviceModel", "raw_streamingDevice", "raw_brand",
    "deviceType", "deviceModel", "streamingDevice", "brand",
    "norm_rssi", "norm_snr", "norm_rx", "norm_tx", "ret_perc", "norm_reboot",
    "band_utilization", "norm_util", "WIFI_HAPPINESS_INDEX",
    "highest_usage", "packets_perc", "quadrant",
    "n_hh", "n_hl", "n_lh", "n_ll", "distributor", "w_hh", "w_hl", "w_lh", "w_ll", "total_weights",
    "contribution", "HOUSEHOLD_HAPPINESS_INDEX", "household_scored",
]


def score_detail_run(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Every component score, flag, count and weight next to the final scores."""
    d = hh.score_detail(_window(spark, root, t, cfg), (), cfg)
    return d.select(*DETAIL_COLUMNS, hour_literal(t).alias("received_hour"))


def runs_at(history: DataFrame, runs: Sequence[dt.datetime], hours: int = 24) -> DataFrame:
    """Tag each row with every listed run whose trailing window holds it."""
    runs = sorted({as_utc(t) for t in runs})
    tagged = hh.runs_of_each_row(history, runs[0], runs[-1], hours)
    if runs[-1] - runs[0] == dt.timedelta(hours=len(runs) - 1):
        return tagged
    return tagged.where(F.col("run_hour").isin(*(hour_literal(t) for t in runs)))


def household_scores_at(history: DataFrame, runs: Sequence[dt.datetime], cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Household scores of several runs in one plan, keyed by run_hour."""
    profiles = pr.client_profiles(runs_at(history, runs, cfg.window_hours), ["run_hour"], cfg.one_profile_per_mac)
    return hh.households(hh.contributions(profiles, ["run_hour"], cfg), ["run_hour"])


def household_scores_between(history: DataFrame, first: dt.datetime, last: dt.datetime,
                             cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Household scores of every run hour first..last, without copying each row into every run."""
    profiles = pr.sliding_profiles(history, first, last, cfg.window_hours, per_mac=cfg.one_profile_per_mac)
    return hh.households(hh.score_detail_of_runs(profiles, ["run_hour"], cfg), ["run_hour"])


def score_drop_alerts(spark: SparkSession, root: str, t=DROP_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Households whose score fell by 20 points or more in a day."""
    before_t = as_utc(t) - dt.timedelta(hours=24)
    scores = household_scores_at(tb.client_hour_history(spark, root), [before_t, t], cfg).where(
        F.col("HOUSEHOLD_HAPPINESS_INDEX").isNotNull()
    )
    before = scores.where(F.col("run_hour") == hour_literal(before_t)).select(
        *HOUSEHOLD_KEYS, F.col("HOUSEHOLD_HAPPINESS_INDEX").alias("score_before")
    )
    after = scores.where(F.col("run_hour") == hour_literal(t)).select(
        *[F.col(k).alias(f"_a_{k}") for k in HOUSEHOLD_KEYS], F.col("HOUSEHOLD_HAPPINESS_INDEX").alias("score_after")
    )
    cond = None
    for k in HOUSEHOLD_KEYS:
        c = before[k] == after[f"_a_{k}"]
        cond = c if cond is None else cond & c
    j = before.join(after, cond, "inner").withColumn("drop", F.col("score_before") - F.col("score_after"))
    return j.where(F.col("drop") >= 20).select(*HOUSEHOLD_KEYS, "score_before", "score_after", "drop")


def household_score_drivers(spark: SparkSession, root: str, t=DEFAULT_T, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Per household, how many points of its score each component costs, worst first.

    Each contributing client loses its weight times the component's weight
    times what the component lacks of 1.  Pods are scored on signal alone and
    have no such parts.
    """
    components = {
        "rssi": cfg.w_rssi * (1 - F.least("norm_rssi", F.lit(1.0))), "snr": cfg.w_snr * (1 - F.least("norm_snr", F.lit(1.0))),
        "rx": cfg.w_rx * (1 - F.least("norm_rx", F.lit(1.0))), "tx": cfg.w_tx * (1 - F.least("norm_tx", F.lit(1.0))),
        "util": cfg.w_util * (1 - F.least("norm_util", F.lit(1.0))), "reboot": cfg.w_reboot * (1 - F.least("norm_reboot", F.lit(1.0))),
    }
    clients = contributions_at(spark, root, t, cfg).where(
        hh.not_null([*HOUSEHOLD_KEYS, "contribution"]) & (F.col("client_type") == "connected_client"))
    lost = clients.groupBy(*HOUSEHOLD_KEYS).agg(*[F.sum(100 * F.col("weight") * c).alias(f"_{name}") for name, c in components.items()])
    # Sorted by falling points, then by name.
    parts = F.sort_array(F.array(*[
        F.struct((-F.round(f"_{name}", 6)).alias("order"), F.lit(name).alias("component"), F.col(f"_{name}").alias("lost_points")) for name in components]))
    return lost.select(*HOUSEHOLD_KEYS, F.posexplode(parts).alias("_place", "_part")).select(
        *HOUSEHOLD_KEYS, "_part.component", "_part.lost_points", (F.col("_place") + 1).alias("driver_rank"))


def score_fault_impact_of(window: DataFrame, corrected: ScoreConfig = CORRECTED) -> DataFrame:
    """Household scores of one window as they are computed, beside scores with the known faults corrected.

    The corrected scores also count rows once that reruns have repeated.
    """
    def scores(rows: DataFrame, cfg: ScoreConfig, name: str) -> DataFrame:
        profiles = pr.client_profiles(rows, (), cfg.one_profile_per_mac)
        return hh.households(hh.contributions(profiles, (), cfg)).withColumnRenamed("HOUSEHOLD_HAPPINESS_INDEX", name)

    both = scores(window, DEFAULT_SCORE, "score_now").unionByName(scores(window.distinct(), corrected, "score_fixed"), allowMissingColumns=True)
    return both.groupBy(*HOUSEHOLD_KEYS).agg(F.max("score_now").alias("score_now"), F.max("score_fixed").alias("score_fixed"))


def score_fault_impact(spark: SparkSession, root: str, t=DEFAULT_T) -> DataFrame:
    """What correcting the scoring faults would change for each household."""
    return score_fault_impact_of(_window(spark, root, t, DEFAULT_SCORE))


def postal_code_score_summary(spark: SparkSession, root: str, t=DEFAULT_T) -> DataFrame:
    """Per postal code and family, how household scores are distributed."""
    scores = hh.households(contributions_at(spark, root, t))
    s = F.col("HOUSEHOLD_HAPPINESS_INDEX")
    return scores.groupBy("postalCode", "GW_MODEL").agg(
        F.count(F.lit(1)).alias("households"),
        F.count(s).alias("scored"),
        F.avg(s).alias("mean_score"),
        F.count(F.when(s < 50, 1)).alias("poor"),
        lower_median("HOUSEHOLD_HAPPINESS_INDEX").alias("median_score"),
    )


def household_score_trend_of(history: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Household scores at every whole run hour of the history, each over its own window."""
    span = instant_range(history, "received_hour")
    first, last = span if span is not None else (DEFAULT_T, DEFAULT_T)
    return household_scores_between(history, first, last, cfg)


def household_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Household Wi-Fi score for every run hour of the history."""
    return household_score_trend_of(tb.client_hour_history(spark, root))
