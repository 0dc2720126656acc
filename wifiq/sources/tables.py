"""Reading the input tables against their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wifiq.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored column's type disagrees with the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        have = {f.name.lower(): f.dataType for f in stored.fields}
        return all(
            f.name.lower() not in have or _compatible(f.dataType, have[f.name.lower()])
            for f in declared.fields
        )
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _compatible(declared.elementType, stored.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(declared) is type(stored)


def check_schema(declared: T.StructType, stored: T.StructType, name: str = "table") -> None:
    """Raise SchemaMismatch when a stored column has another type than declared.

    Columns absent from storage are allowed and read as NULL.
    """
    have = {f.name.lower(): f for f in stored.fields}
    bad = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored {have[f.name.lower()].dataType.simpleString()}"
        for f in declared.fields
        if f.name.lower() in have and not _compatible(f.dataType, have[f.name.lower()].dataType)
    ]
    if bad:
        raise SchemaMismatch(f"{name}: " + "; ".join(bad))


def read_table(spark: SparkSession, root: str, name: str, *, validate: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    With validate, the stored schema (from the Parquet footers) is checked
    first, so that a type change upstream fails the read instead of silently
    turning into NULLs.
    """
    path = table_path(root, name)
    declared = INPUT_SCHEMAS[name]
    if validate:
        check_schema(declared, spark.read.parquet(path).schema, name)
    return spark.read.schema(declared).parquet(path)


def gateway_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_reports")


def cpe_device_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cpe_device_events")


def modem_tier_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "modem_tier_daily")


def client_hour_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "client_hour_history")
