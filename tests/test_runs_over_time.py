"""Backfills, reruns, restarts and time zones: the same hours give the same results."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from builders import report, reports_frame
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F
from wifiq.operators.wide import wide_hourly
from wifiq.plans import graph, scores
from wifiq.sources import tables as tb
from wifiq.streaming import queries as streams

SF = "sf0.001"
UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("query", ["stream_gateway_hour_counts", "stream_error_alerts", "stream_client_hour_merge"])
def test_streams_resume_in_their_folder(spark, scratch_dir, query):
    reports = tb.gateway_reports(spark, data_dir(SF))
    half = F.pmod(F.xxhash64("device"), F.lit(2)) == 0
    for part in (half, ~half):
        reports.where(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/gateway_reports.parquet")
        resumed = getattr(streams, query)(spark, scratch_dir, folder=f"{scratch_dir}/state")
    assert_same_rows(resumed, spark_rows(getattr(streams, query)(spark, scratch_dir)))


def test_reports_without_clients_stay_in_the_wide_table(spark):
    hour = dt.datetime(2026, 5, 5, 8, tzinfo=UTC)
    rows = wide_hourly(reports_frame(spark, [report("a", "G1", hour)])).collect()
    assert [(r.deviceSourceId, r["5GclientMac_split"]) for r in rows] == [("G1", None)]


def test_components_of_a_long_chain(spark):
    # Made-up gateways, each sharing one device with the next.
    rows = [(f"G{i:03}", f"M{j}", "connected_client") for i in range(150) for j in (i, i + 1)]
    found = graph.shared_device_components_of(spark.createDataFrame(rows, "deviceSourceId string, clientMac string, client_type string"))
    assert {(r.component, r.size) for r in found.collect()} == {("G000", 150)}
