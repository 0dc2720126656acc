"""Household usage shares, quadrant weights and the household Wi-Fi score.

Every household quantity is a grouped aggregate joined back to the
profiles.  Aggregates combine partially on every task before the shuffle,
so a gateway that holds a large share of all profiles adds one row per task
instead of a hot window partition; the join back of such a gateway is split
by adaptive skew-join handling, and a small aggregate side is broadcast by
adaptive execution after its size is measured.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wifiq.config import DEFAULT_SCORE, ScoreConfig
from wifiq.functions.numeric import lower_median, r2
from wifiq.functions.timeutil import hour_literal
from wifiq.operators.grouping import join_group_aggregates
from wifiq.operators.profiles import clean_labels, client_profiles, trailing_window
from wifiq.operators.scoring import band_utilization, row_components, with_client_score
from wifiq.schemas import GATEWAY_KEYS, HOUSEHOLD_KEYS, IDENTITY_KEYS, SCORE_COLUMNS
from wifiq.sources.workdir import materialize

QUADRANTS = ("hh", "hl", "lh", "ll")
# Order in which the weights of empty quadrants are added up.
DISTRIBUTION_ORDER = ("hh", "ll", "hl", "lh")


def not_null(cols: Sequence[str]) -> Column:
    """True when none of the named columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def household_usage(profiles: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Total packets per gateway identity and family (named highest_usage, but a sum)."""
    return profiles.groupBy(*run_cols, *IDENTITY_KEYS, "GW_MODEL").agg(F.sum("sum_usage").alias("_usage_total"))


def with_usage_share(df: DataFrame) -> DataFrame:
    """Each profile's share of its household's packets, once the total is attached."""
    highest = F.when(not_null([*IDENTITY_KEYS, "GW_MODEL"]), F.col("_usage_total"))
    return df.withColumn("highest_usage", highest).drop("_usage_total").withColumn(
        "packets_perc", r2(F.try_divide(F.col("sum_usage"), F.col("highest_usage")))
    )


def quadrant(modulation_high: Column, usage_high: Column) -> Column:
    return (
        F.when(modulation_high & usage_high, F.lit("hh"))
        .when(modulation_high & ~usage_high, F.lit("hl"))
        .when(~modulation_high & usage_high, F.lit("lh"))
        .when(~modulation_high & ~usage_high, F.lit("ll"))
    )


def with_quadrant(df: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Add the modulation and usage quadrant under which a profile is counted."""
    usage_high = F.col("packets_perc") >= F.lit(cfg.usage_high_from)
    q = quadrant(F.col("med_maxtx") > F.lit(cfg.modulation_high_above), usage_high)
    return df.withColumn("quadrant", F.when(not_null(HOUSEHOLD_KEYS), q))


def gateway_weights(df: DataFrame, run_cols: Sequence[str] = (), cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """One row per gateway: profiles per quadrant and the weight each of them carries."""
    return with_quadrant_weights(df.groupBy(*run_cols, *GATEWAY_KEYS).agg(
        *[F.count_if(F.col("quadrant") == name).alias(f"n_{name}") for name in QUADRANTS]
    ), cfg)


def with_quadrant_weights(df: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Add the weight of a profile in each quadrant, from the gateway's profiles per quadrant.

    Empty quadrants give their base weight to the occupied ones in equal
    parts; each quadrant's weight is then shared among its profiles.
    """
    base = {"hh": cfg.base_hh, "hl": cfg.base_hl, "lh": cfg.base_lh, "ll": cfg.base_ll}
    occupied = sum(((F.col(f"n_{n}") > 0).cast("int") for n in QUADRANTS), F.lit(0))
    empty = F.lit(0.0)
    for n in DISTRIBUTION_ORDER:
        empty = empty + F.when(F.col(f"n_{n}") == 0, F.lit(base[n])).otherwise(F.lit(0.0))
    df = df.withColumn("distributor", F.try_divide(empty, occupied.cast("double")))
    for n in QUADRANTS:
        df = df.withColumn(
            f"w_{n}",
            F.when(F.col(f"n_{n}") > 0, (F.lit(base[n]) + F.col("distributor")) / F.col(f"n_{n}")).otherwise(
                F.lit(0.0)
            ),
        )
    return df.withColumn(
        "total_weights", sum((F.col(f"n_{n}") * F.col(f"w_{n}") for n in QUADRANTS), F.lit(0.0))
    )


def with_contributions(df: DataFrame, run_cols: Sequence[str] = (), cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Add each profile's `quadrant`, its gateway's weights, its own `weight` and its part of the household score."""
    df = with_quadrant(df, cfg)
    return with_contribution(join_group_aggregates(df, [([*run_cols, *GATEWAY_KEYS], gateway_weights(df, run_cols, cfg))]), cfg)


def with_contribution(df: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Add each profile's own `weight` and its part of the household score, once its gateway's weights are attached.

    By default the weight is picked with modulation high at >= 444, one step
    wider than the boundary used for counting, as the household score has
    always been computed; the switch uses one boundary for both.
    """
    if cfg.single_modulation_boundary:
        mod_high = F.col("med_maxtx") > F.lit(cfg.modulation_high_above)
    else:
        mod_high = F.col("med_maxtx") >= F.lit(cfg.modulation_high_above)
    q = quadrant(mod_high, F.col("packets_perc") >= F.lit(cfg.usage_high_from))
    weight = F.when(q == "hh", F.col("w_hh")).when(q == "hl", F.col("w_hl")).when(
        q == "lh", F.col("w_lh")
    ).when(q == "ll", F.col("w_ll"))
    df = df.withColumn("weight", F.when(not_null(GATEWAY_KEYS), weight))
    return df.withColumn("contribution", F.col("WIFI_HAPPINESS_INDEX") / F.lit(100.0) * F.col("weight"))


def household_scores(df: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """One row per household: the sum of its profiles' contributions from 0 to 100, and whether it counts as scored."""
    grouped = df.groupBy(*run_cols, *HOUSEHOLD_KEYS).agg(*[total.alias(name) for name, total in household_totals().items()])
    return with_household_score(grouped).select(*run_cols, *HOUSEHOLD_KEYS, "HOUSEHOLD_HAPPINESS_INDEX", "household_scored")


def household_totals() -> dict[str, Column]:
    """What a household's score is made from, as aggregates over its profiles.

    Summed as fixed-scale decimals, so the total and its rounding do not
    depend on the order in which partitions add their rows.
    """
    return {"_exact": F.sum(F.col("contribution").cast("decimal(38,18)")), "_eligible": F.max(not_null(GATEWAY_KEYS).cast("int"))}


def with_household_score(df: DataFrame) -> DataFrame:
    """Add the household's score and whether it counts as scored, once its totals are attached."""
    total = F.round(F.col("_exact") * F.lit(100), 2).cast("double")
    clamped = F.when(total < 0, F.lit(0.0)).when(total > 100, F.lit(100.0)).otherwise(total)
    scored = not_null(HOUSEHOLD_KEYS) & (F.col("_eligible") == 1)
    return df.withColumns({"HOUSEHOLD_HAPPINESS_INDEX": clamped, "household_scored": scored}).drop("_exact", "_eligible")


def client_detail(profiles: DataFrame, run_cols: Sequence[str] = (), cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Every profile with its component scores, client score and share of the household's usage.

    `profiles` may hold several runs, told apart by `run_cols`.  They are
    written once to the shared checkpoint folder, so the history window is
    read once and the medians are computed once.
    """
    profiles = profiles.where(not_null(IDENTITY_KEYS))
    base = materialize(row_components(profiles, cfg).select("*", *clean_labels(cfg)), "score-profiles")
    level1 = join_group_aggregates(base, [
        ([*run_cols, *IDENTITY_KEYS, "tag"], band_utilization(base, run_cols)),
        ([*run_cols, *IDENTITY_KEYS, "GW_MODEL"], household_usage(base, run_cols)),
    ])
    return with_usage_share(with_client_score(level1, cfg))


def contributions(profiles: DataFrame, run_cols: Sequence[str] = (), cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """What `client_detail` gives, with each profile's weight and part of the household score.

    The first level (band utilization and usage totals) is written once; the
    levels above only re-read that small table.
    """
    return with_contributions(materialize(client_detail(profiles, run_cols, cfg), "score-level1"), run_cols, cfg)


def score_detail_of_runs(profiles: DataFrame, run_cols: Sequence[str], cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """What `contributions` gives, with each household's score, for profiles of many runs.

    A gateway's profiles of one run meet in one task, which all levels then
    share: the profiles travel once and nothing is written.  Even a gateway
    with a large part of all profiles is spread over as many tasks as there
    are runs; for a few runs `contributions` spreads it further.
    """
    def over(*keys: str) -> WindowSpec:
        return Window.partitionBy("_place", *run_cols, *keys)

    df = profiles.where(not_null(IDENTITY_KEYS)).withColumn("_place", F.xxhash64(*run_cols, *IDENTITY_KEYS)).repartition("_place")
    df = row_components(df, cfg).select("*", *clean_labels(cfg))
    df = df.withColumn("band_utilization", lower_median("channel_utilization").over(over(*IDENTITY_KEYS, "tag")))
    df = df.withColumn("_usage_total", F.sum("sum_usage").over(over(*IDENTITY_KEYS, "GW_MODEL")))
    df = with_quadrant(with_usage_share(with_client_score(df, cfg)), cfg)
    counts = {f"n_{name}": F.count_if(F.col("quadrant") == name).over(over(*GATEWAY_KEYS)) for name in QUADRANTS}
    df = with_contribution(with_quadrant_weights(df.withColumns(counts), cfg), cfg)
    totals = {name: total.over(over(*HOUSEHOLD_KEYS)) for name, total in household_totals().items()}
    return with_household_score(df.withColumns(totals)).drop("_place")


def score_detail(history: DataFrame, run_cols: Sequence[str] = (), cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Every profile of the history with what `contributions` gives and its household's score.

    `history` must already be limited to the window(s) wanted; with run_cols
    it carries one copy of each row per run it belongs to.
    """
    df = contributions(client_profiles(history, run_cols, cfg.one_profile_per_mac), run_cols, cfg)
    return join_group_aggregates(df, [([*run_cols, *HOUSEHOLD_KEYS], household_scores(df, run_cols))])


def households(df: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """One row per scored household (per run), from profiles with their contributions."""
    return household_scores(df, run_cols).where("household_scored").drop("household_scored")


def score_report(detail: DataFrame, run_at: Column | dt.datetime | None = None) -> DataFrame:
    """The 28-column score table: profiles of households that have a score row."""
    stamp = run_at if isinstance(run_at, Column) else hour_literal(run_at)
    return detail.where(F.col("household_scored")).select(
        *HOUSEHOLD_KEYS,
        "clientMac",
        F.col("med_rssi").alias("rssi"),
        "channel_width",
        "noise",
        F.col("sum_usage").alias("usage"),
        F.col("med_snr").alias("snr"),
        F.col("med_maxtx").alias("maxtx"),
        F.col("med_tx").alias("tx"),
        F.col("med_maxrx").alias("maxrx"),
        F.col("sum_retransmissions").alias("retransmissions"),
        F.col("band_utilization").alias("channel_utilization"),
        "tag",
        F.col("sum_reboot").alias("reboot"),
        "total_clients",
        "client_type",
        "deviceType",
        "deviceModel",
        "streamingDevice",
        "brand",
        "WIFI_HAPPINESS_INDEX",
        "HOUSEHOLD_HAPPINESS_INDEX",
        stamp.alias("received_hour"),
    ).select(*SCORE_COLUMNS)


def runs_of_each_row(history: DataFrame, first: dt.datetime, last: dt.datetime, hours: int = 24) -> DataFrame:
    """Tag every row with each run hour whose trailing window holds it.

    A row at hour h belongs to runs h .. h + hours, limited to [first, last].
    For a few runs, or runs that see different rows; `sliding_profiles` covers
    long ranges without copying each row into every run.
    """
    lo, hi = hour_literal(first), hour_literal(last)
    start = F.greatest(F.col("received_hour"), lo)
    stop = F.least(F.col("received_hour") + F.expr(f"INTERVAL {int(hours)} HOURS"), hi)
    runs = F.sequence(start, stop, F.expr("INTERVAL 1 HOUR"))
    return history.where(
        (F.col("received_hour") <= hi)
        & (F.col("received_hour") >= hour_literal(first - dt.timedelta(hours=hours)))
    ).withColumn("run_hour", F.explode(runs))
