"""Looking facts up as they were known at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(lookups: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, dated: str) -> DataFrame:
    """Attach to each lookup the latest fact of its keys dated `at` or earlier.

    `lookups` has the keys and the column `at`, `facts` the keys, the column
    `dated` and others.  Both are stacked and each key's rows are read in
    order, so no row meets all earlier ones as in a join on an inequality.
    Keys should have one fact per date; of several the choice is open.  The
    facts' columns, `dated` included, are NULL where none is early enough.
    """
    values = [c for c in facts.columns if c not in keys]
    fact = F.struct(*values)
    stacked = facts.select(*keys, F.col(dated).alias("_at"), F.lit(0).alias("_asks"), fact.alias("_fact")).unionByName(
        lookups.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct("*").alias("_lookup")), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = stacked.withColumn("_found", F.last("_fact", ignorenulls=True).over(earlier)).where("_asks = 1")
    return found.select("_lookup.*", *(F.col(f"_found.{c}").alias(c) for c in values))
