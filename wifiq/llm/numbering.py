"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one window sorts on average.
SLICE_ROWS = 20_000


def running_total(rows: DataFrame, group: list[str], order: list[str], amount: Column, name: str, total_rows: int) -> DataFrame:
    """Add the sum of `amount` over all rows that come earlier in the same group.

    The order inside a group is free but fixed: rows are dealt into slices by
    hash of the `order` columns, and sorted by them inside a slice.  Slices
    hold about SLICE_ROWS rows however large the group, and only one total per
    group and slice is added up across them.  With an amount of 1 the result
    numbers the rows from 0 without gaps.  `total_rows` is the size of the
    whole table.
    """
    slices = total_rows // SLICE_ROWS + 1
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices))).withColumn("_amount", amount.cast("long"))
    totals = dealt.groupBy(*group, "_slice").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(g).alias(f"_{g}") for g in group), F.col("_slice").alias("_of"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = dealt.withColumn("_within", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    match = F.col("_slice") == F.col("_of")
    for g in group:
        match &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return numbered.join(totals, match).withColumn(name, F.col("_before") + F.col("_within")).select(*rows.columns, name)
