"""Component scores of a client profile and the client Wi-Fi score.

All components are column expressions over a profile row, except the band
utilization, which is a window over the profiles of one gateway and band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiq.config import (
    DEFAULT_SCORE,
    RSSI_CEILING,
    RSSI_FLOORS,
    SNR_CEILING,
    SNR_FLOOR,
    TIER_LOW_MAX,
    TIER_MIDDLE_MAX,
    TIERS,
    ScoreConfig,
)
from wifiq.functions.numeric import clamp01, lower_median, r2
from wifiq.schemas import IDENTITY_KEYS


def rate_tier(med_maxrx: Column) -> Column:
    return (
        F.when(med_maxrx <= TIER_LOW_MAX, F.lit("low"))
        .when(med_maxrx <= TIER_MIDDLE_MAX, F.lit("middle"))
        .when(med_maxrx > TIER_MIDDLE_MAX, F.lit("high"))
    )


def rssi_floor(model: Column, band: Column, tier: Column) -> Column:
    """Lower RSSI bound for a family, band and tier; NULL when there is none."""
    pairs = []
    for (fam, b), floors in RSSI_FLOORS.items():
        for t, v in zip(TIERS, floors):
            pairs += [F.lit(f"{fam}|{b}|{t}"), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.concat_ws("|", model, band, tier))


def signal_scores(profiles: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """norm_rssi and norm_snr, each in [0, 1], 0 when no floor applies."""
    # In steps of their own: as one expression, generated code outgrows what the JVM compiles and runs ten times slower.
    profiles = profiles.withColumn("_tier", rate_tier(F.col("med_maxrx")))
    profiles = profiles.withColumn("_floor", rssi_floor(F.col("GW_MODEL"), F.col("tag"), F.col("_tier")))
    floor = F.col("_floor")
    is_pod = F.col("client_type") == "pod"
    rssi = F.col("med_rssi")
    client_rssi = clamp01(r2((rssi - floor) / (F.lit(RSSI_CEILING) - floor)))
    if cfg.fix_pod_scale:
        pod_rssi = clamp01(r2((rssi + 100.0) / cfg.pod_range))
    else:
        pod_rssi = clamp01(r2(F.lit(1.0) - (rssi + 100.0) / 99.0))
    norm_rssi = F.coalesce(
        F.when(is_pod, pod_rssi).when(floor.isNotNull(), client_rssi), F.lit(0.0)
    )
    snr = F.col("med_snr")
    s = r2((snr - SNR_FLOOR) / (SNR_CEILING - SNR_FLOOR))
    if not cfg.fix_xb7t_snr_bounds:
        odd = (
            (F.col("GW_MODEL") == "XB7-T") & (F.col("tag") == "2G")
            & (F.col("_tier") == "low")
        )
        s = F.when(odd, r2((snr + 84.0) / (RSSI_CEILING + 84.0))).otherwise(s)
    if cfg.fix_snr_fallback:
        snr_score = clamp01(s)
    else:
        snr_score = F.when(s <= 0, F.lit(0.0)).when(s >= 1, F.lit(1.0)).otherwise(F.col("norm_rssi"))
    return profiles.withColumn("norm_rssi", norm_rssi).withColumn(
        "norm_snr", F.coalesce(F.when(floor.isNotNull(), snr_score), F.lit(0.0))
    ).drop("_tier", "_floor")


def link_rate_scores(profiles: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Actual over maximum rate.  The names are swapped, as the score table has them."""
    rx = r2(F.try_divide(F.col("med_tx"), F.col("med_maxtx")))
    tx = r2(F.try_divide(F.col("med_rx"), F.col("med_maxrx")))
    if cfg.clamp_link_rates:
        rx, tx = clamp01(rx), clamp01(tx)
    return profiles.withColumn("norm_rx", F.coalesce(rx, F.lit(0.0))).withColumn(
        "norm_tx", F.coalesce(tx, F.lit(0.0))
    )


def retransmission_and_reboot_scores(profiles: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    ret = clamp01(r2(F.lit(1.0) - F.try_divide(F.col("sum_retransmissions"), F.col("sum_usage"))))
    reboot = clamp01(r2(F.lit(1.0) - F.col("sum_reboot") / F.lit(cfg.reboot_limit)))
    return profiles.withColumn("ret_perc", ret).withColumn("norm_reboot", F.coalesce(reboot, F.lit(0.0)))


def band_utilization(profiles: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Median of the profiles' median utilization per gateway identity and band.

    A grouped median (partial per task, then merged), so one very large
    gateway is not a single window partition.
    """
    return profiles.groupBy(*run_cols, *IDENTITY_KEYS, "tag").agg(
        lower_median("channel_utilization").alias("band_utilization")
    )


def utilization_score(u: Column, cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    """1 up to util_low percent, falling linearly to 0 at util_high; NULL gives 1."""
    span = cfg.util_high - cfg.util_low
    # Casting to bigint drops the fraction toward zero; NaN gives NULL.
    truncated = u.try_cast("bigint")
    score = clamp01(r2(F.lit(1.0) - (truncated - F.lit(cfg.util_low)) / F.lit(span)))
    return F.coalesce(score, F.lit(1.0))


def client_score(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    """Weighted client Wi-Fi index; pods are scored on signal alone."""
    weighted = (
        F.lit(cfg.w_rssi) * F.col("norm_rssi")
        + F.lit(cfg.w_snr) * F.col("norm_snr")
        + F.lit(cfg.w_rx) * F.col("norm_rx")
        + F.lit(cfg.w_tx) * F.col("norm_tx")
        + F.lit(cfg.w_util) * F.col("norm_util")
        + F.lit(cfg.w_reboot) * F.col("norm_reboot")
    )
    if cfg.w_retransmission:
        weighted = weighted + F.lit(cfg.w_retransmission) * F.coalesce(F.col("ret_perc"), F.lit(0.0))
    return F.when(F.col("client_type") == "pod", F.round(F.lit(100.0) * F.col("norm_rssi"), 0)).otherwise(
        r2(F.lit(100.0) * weighted)
    )


def row_components(profiles: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """The component scores that depend on the profile alone."""
    df = signal_scores(profiles, cfg)
    df = link_rate_scores(df, cfg)
    return retransmission_and_reboot_scores(df, cfg)


def with_client_score(df: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Utilization score and client index, once band_utilization is attached."""
    df = df.withColumn("norm_util", utilization_score(F.col("band_utilization"), cfg))
    return df.withColumn("WIFI_HAPPINESS_INDEX", client_score(cfg))
