"""Rounding, clamping and exact medians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(c: Column) -> Column:
    """Round half up to two places.

    Spark rounds a double through its shortest decimal text, so 23/40 gives
    0.58, which is what the scores have always reported.
    """
    return F.round(c, 2)


def clamp01(c: Column) -> Column:
    """Limit to [0, 1], keeping NULL as NULL (unlike least/greatest)."""
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def lower_median(name: str) -> Column:
    """Exact lower median of a column: element ceil(n/2) of its non-NULL values.

    percentile_disc keeps a value -> count map per group, so its buffer is
    bounded by the number of distinct values, and it aggregates partially
    before the shuffle.  It also works as a window function.  Unlike
    median(), it never interpolates: 1, 2, 3, 4 gives 2.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")

