"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, through Spark's reader, so any storage works."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
