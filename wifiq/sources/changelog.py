"""A table kept as the changes made to it.

Each batch of changes becomes files of its own, so nothing that is stored
already is rewritten, and what was known at any earlier point can be read
back.  Compaction merges the files of many batches into few; readers then use
these and later batches.  Superseded files stay, for readers that still use
them, and can be expired by age.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.sources.workdir import path_exists


def _batches(store: str) -> str:
    return os.path.join(store, "batches")


def _merged(store: str) -> str:
    return os.path.join(store, "merged")


def append_changes(changes: DataFrame, store: str, batch_id: int) -> None:
    """Add a batch of changes; the same batch again replaces its own files only."""
    changes.write.mode("overwrite").parquet(os.path.join(_batches(store), f"batch={batch_id}"))


def merged_up_to(spark: SparkSession, store: str) -> int:
    """The last batch that a finished compaction covers; -1 without any."""
    if not path_exists(spark, _merged(store)):
        return -1
    found = [r[0] for r in spark.read.parquet(_merged(store)).select("upto").distinct().collect()]
    return max((n for n in found if path_exists(spark, os.path.join(_merged(store), f"upto={n}", "_SUCCESS"))), default=-1)


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    """All changes, each once, wherever compaction has put it."""
    upto = merged_up_to(spark, store)
    changes = spark.read.parquet(_batches(store)).where(F.col("batch") > upto).drop("batch")
    if upto < 0:
        return changes
    return spark.read.parquet(os.path.join(_merged(store), f"upto={upto}")).unionByName(changes)


def compact(spark: SparkSession, store: str, keys: list[str], files: int) -> int:
    """Merge all batches so far into about `files` files, each key's changes side by side; returns the last batch covered."""
    last = spark.read.parquet(_batches(store)).agg(F.max("batch")).first()[0]
    if last is None or last <= merged_up_to(spark, store):
        return merged_up_to(spark, store)
    changes = read_changes(spark, store)
    changes.repartition(files, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(os.path.join(_merged(store), f"upto={last}"))
    return last
