"""Each flatten switch changes exactly the behaviour it names; the defaults keep the historical rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from builders import band_lists, hour, report, reports_frame
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from wifiq.config import FlattenConfig, RunConfig, ScoreConfig
from wifiq.operators import household as hh
from wifiq.operators import telemetry as tm
from wifiq.operators.profiles import trailing_window
from wifiq.plans import jobs, pipeline, scores
from wifiq.sources import tables as tb

AT = hour(5, 8)


def _metrics(spark, rows, cfg=FlattenConfig()):
    return {(r.clientMac, r.tag): r for r in tm.client_hour_metrics(reports_frame(spark, rows), cfg).collect()}


def test_null_metric_list(spark):
    attrs = band_lists("2G", "M1,M2", value="-50")
    del attrs["NF_1_split"]
    rows = [report("a", "G", AT, **attrs)]
    assert _metrics(spark, rows) == {}
    got = _metrics(spark, rows, FlattenConfig(null_list_as_empty=True))
    assert set(got) == {("M1", "2G"), ("M2", "2G")} and got[("M1", "2G")].noise is None


def test_numeric_maximum(spark):
    attrs = band_lists("5G", "M1", value="-45")
    rows = [report("a", "G", AT, **attrs), report("a", "G", AT, **{**attrs, "5GRSSI_split": "-80"})]
    assert _metrics(spark, rows)[("M1", "5G")].rssi == -80.0
    assert _metrics(spark, rows, FlattenConfig(numeric_max=True))[("M1", "5G")].rssi == -45.0


def test_reboot_once_per_report(spark):
    attrs = {**band_lists("5G", "M1,M2,M3"), "rdkb_rebootreason_split": "power-on"}
    reports = reports_frame(spark, [report("a", "G", AT, **attrs)])
    assert tm.gateway_hour_facts(reports).first().reboot == 3
    assert tm.gateway_hour_facts(reports, FlattenConfig(reboot_once_per_report=True)).first().reboot == 1


def test_lone_2g_pods(spark):
    reports = reports_frame(spark, [report("a", "G", AT, **{"2GPodMac_split": "P1", "2GPodRSSI_split": "-60"})])
    assert tm.pod_hour_rssi(reports).count() == 0
    kept = tm.pod_hour_rssi(reports, FlattenConfig(keep_lone_2g_pods=True)).collect()
    assert [(r.clientMac, r.tag, r.rssi) for r in kept] == [("P1", "2G", -60.0)]


def test_parse_6g_metrics(spark):
    rows = [report("a", "G", AT, **band_lists("6G", "M6", value="5"))]
    assert _metrics(spark, rows)[("M6", "6G")].packets_sent == 0.0
    assert _metrics(spark, rows, FlattenConfig(parse_6g_metrics=True))[("M6", "6G")].packets_sent == 5.0


def test_run_pipeline_equals_the_written_chain(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="wifiq-chain-")
    paths = jobs.hourly_run(spark, root, out)
    written = spark.read.parquet(paths["score_staging"])
    one_plan = pipeline.run_pipeline(
        tb.gateway_reports(spark, root), tb.cpe_device_events(spark, root), tb.client_hour_history(spark, root),
        "2026-05-05", 12, RunConfig(),
    )
    assert one_plan.count() > 0
    assert_same_rows(one_plan, spark_rows(written.select(*one_plan.columns)))
    assert written.select(F.max("received_hour")).first()[0] is not None


def test_one_profile_per_mac(spark):
    history = trailing_window(tb.client_hour_history(spark, data_dir("sf0.01")),
                              dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc))
    keys = ["accountSourceId", "deviceSourceId", "AccountId", "GW_MODEL", "make", "postalCode", "model", "clientMac"]
    default = hh.score_detail(history)
    per_mac = hh.score_detail(history, cfg=ScoreConfig(one_profile_per_mac=True))
    assert default.select(*keys).distinct().count() == per_mac.count() < default.count()


def test_corrected_scores_ignore_repeated_rows(spark):
    history = trailing_window(tb.client_hour_history(spark, data_dir("odd")), scores.DEFAULT_T)
    once = {tuple(r)[:6]: tuple(r)[6:] for r in scores.score_fault_impact_of(history).collect()}
    twice = {tuple(r)[:6]: tuple(r)[6:] for r in scores.score_fault_impact_of(history.union(history)).collect()}
    assert once and {k: v[1] for k, v in once.items()} == {k: v[1] for k, v in twice.items()}
    now = {tuple(r)[:6]: r[6] for r in scores.household_wifi_score(spark, data_dir("odd")).collect()}
    assert {k: v[0] for k, v in once.items() if k in now} == now
    assert any(now != fixed for now, fixed in once.values())
