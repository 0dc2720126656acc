"""Per-group aggregates attached to the rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_led(keys: Sequence[str]) -> list[Column]:
    """Group keys led by their 64-bit hash, as the column `_kh`.

    Text maxima and medians are aggregated by sorting on the group keys; a
    leading hash makes most comparisons one number instead of several texts.
    The hash is a function of the keys, so the groups are unchanged; drop
    `_kh` after the aggregate.
    """
    return [F.xxhash64(*[F.col(k) for k in keys]).alias("_kh"), *[F.col(k) for k in keys]]


def join_group_aggregates(df: DataFrame, groups: Sequence[tuple[Sequence[str], DataFrame]]) -> DataFrame:
    """Left-join per-group aggregate frames onto `df`, NULL key values matching NULL.

    Each frame holds its keys and aggregate columns.  A frame small enough is
    broadcast by adaptive execution after its size is measured; otherwise a
    skewed key's partition of `df` is split by adaptive skew-join handling.
    """
    for n, (keys, grouped) in enumerate(groups):
        renamed = grouped.select(*[F.col(k).alias(f"_g{n}_{k}") for k in keys],
                                 *[c for c in grouped.columns if c not in keys])
        cond = None
        for k in keys:
            c = df[k].eqNullSafe(renamed[f"_g{n}_{k}"])
            cond = c if cond is None else cond & c
        df = df.join(renamed, cond, "left").drop(*[f"_g{n}_{k}" for k in keys])
    return df


def with_group_aggregates(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row of its group (NULL keys group together).

    The grouped side is aggregated map-side before its shuffle.  `df` is read
    twice, so it should be materialized when it is expensive to compute.
    """
    return join_group_aggregates(df, [(keys, df.groupBy(*keys).agg(*aggs))])
