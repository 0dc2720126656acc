"""Idempotent sinks for Structured Streaming micro-batches.

foreachBatch may replay a batch after a failure, so every write here is
keyed by what it replaces (partitions, batch ids), never a blind append.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.sources.sinks import hour_partitioned, replace_partitions
from wifiq.sources.workdir import path_exists, remove_own_folder


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink table read with a known schema; empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    known = spark.createDataFrame([], schema)
    return spark.read.schema(known.schema).parquet(path).select(*known.columns)


def upsert_partitions(batch: DataFrame, target: str, keys: Sequence[str], partition_by: str,
                      scratch: str, batch_id: int) -> None:
    """Replace the rows of `batch`'s keys in a partitioned table, keeping all other rows.

    Only partitions the batch touches are read and rewritten: the merged
    partitions are staged in `scratch` first (a table cannot be overwritten
    while it is being read), then swapped in by dynamic partition overwrite.
    NULL key values match NULL.  Replaying a batch gives the same table: a
    finished staged copy left by a stop is swapped in as it is, since the stop
    may have come after some of the old partitions were gone.
    """
    spark = batch.sparkSession
    columns = batch.columns
    # The micro-batch is written once and read back, so the stream's plan
    # runs a single time however often the rows are used below.
    landed = os.path.join(scratch, f"batch-{batch_id}")
    batch.write.mode("overwrite").parquet(landed)
    batch = spark.read.parquet(landed)
    keyed, part = hour_partitioned(batch, partition_by)
    parts = [r[0] for r in keyed.select(part).distinct().collect()]
    if not parts:
        return
    merged = batch
    staged = os.path.join(scratch, f"upsert-{batch_id}")
    if path_exists(spark, os.path.join(staged, "_SUCCESS")):
        merged = spark.read.parquet(staged)
    elif path_exists(spark, target):
        old = spark.read.parquet(target).where(F.col(part).isin(*parts)).select(*columns)
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        old.join(batch, cond, "left_anti").unionByName(batch).write.mode("overwrite").parquet(staged)
        merged = spark.read.parquet(staged)
    replace_partitions(merged, target, partition_by, columns)
    # The batch's scratch copies were written above by this call; once the
    # target holds the rows they are removed, so a long-running stream does
    # not accumulate a copy of every batch.
    for scratch_copy in (landed, os.path.join(scratch, f"upsert-{batch_id}")):
        if path_exists(spark, scratch_copy):
            remove_own_folder(spark, scratch_copy)


def write_batch_partition(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write a batch's rows as partition batch_id=<id>, replacing that partition on replay."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(target)
    )
