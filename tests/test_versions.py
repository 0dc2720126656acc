"""Versioned gateway-hours: stops, compaction and reading back earlier states."""

from __future__ import annotations

import os

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from wifiq.sources.changelog import compact, read_changes
from wifiq.streaming import versions as vs


def files_of(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_deliveries_add_versions_and_rewrite_nothing(spark, scratch_dir):
    arrivals = spark.read.parquet(f"{data_dir('odd')}/report_arrivals.parquet")
    numbers = sorted(r[0] for r in arrivals.select("delivery").distinct().collect())
    half, store, delivered = numbers[len(numbers) // 2], f"{scratch_dir}/store", f"{scratch_dir}/delivered"
    first, second = arrivals.where(F.col("delivery") <= half), arrivals.where(F.col("delivery") > half)

    vs.land_deliveries(first, delivered)
    vs.record_deliveries(spark, delivered, store, f"{scratch_dir}/progress")
    earlier = vs.versions(read_changes(spark, store)).toPandas()
    files = files_of(store)
    second.repartition("delivery").write.mode("append").partitionBy("delivery").parquet(delivered)
    vs.record_deliveries(spark, delivered, store, f"{scratch_dir}/progress", at_once=7)
    assert files.items() <= files_of(store).items()

    whole = spark_rows(vs.gateway_hour_versions(spark, data_dir("odd")))
    for _ in range(2):
        assert_same_rows(vs.versions(read_changes(spark, store)), whole)
        then = vs.known_after(read_changes(spark, store), half)
        assert then.agg(F.sum("reports")).first()[0] == first.count() == earlier.loc[earlier["replaced_by"].isna(), "reports"].sum()
        assert then.count() == earlier["replaced_by"].isna().sum()
        assert compact(spark, store, vs.KEYS, 2) > 0
