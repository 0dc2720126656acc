"""Queries without a fixed SQL statement: bounds, brute force, laws and round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import band_lists, hour, report, reports_frame
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from wifiq.functions.numeric import lower_median, r2
from wifiq.operators import household as hh
from wifiq.operators import telemetry as tm
from wifiq.operators.scoring import utilization_score
from wifiq.plans import analytics, approx, graph, hourly, jobs, scores
from wifiq.schemas import CLIENT_HOUR_COLUMNS, HOUSEHOLD_KEYS
from wifiq.sources import tables as tb
from wifiq.streaming import queries as streams

SF = "sf0.01"


# ---- column helpers ---------------------------------------------------------------

def test_lower_median_never_interpolates(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, 5.0), (2, None)], "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(lower_median("x").alias("m")).collect()}
    assert got == {1: 2.0, 2: 5.0}


def test_utilization_score_examples(spark):
    df = spark.createDataFrame([(87.0,), (60.0,), (100.0,), (59.5,), (None,)], "u double")
    got = [r.s for r in df.select(utilization_score(F.col("u")).alias("s")).collect()]
    assert got == [0.32, 1.0, 0.0, 1.0, 1.0]


def test_r2_rounds_half_up_on_the_decimal_form(spark):
    df = spark.createDataFrame([(23 / 40,), (0.125,), (71.5,)], "x double")
    assert [r.y for r in df.select(r2(F.col("x")).alias("y")).collect()] == [0.58, 0.13, 71.5]


def test_text_numbers_parse_without_errors(spark):
    from wifiq.functions.text import finite_decimal, to_double, to_int

    # Dirty entries as the feed sends them (made up for the test).
    values = ["-45", " 25.7 ", "NaN", "n/a", "-", "null", " ", "", None, "1e3"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(to_double("t").alias("d"), to_int("t").alias("i"), finite_decimal("t").alias("f")).collect()
    d = [r.d for r in rows]
    assert d[0] == -45.0 and d[1] == 25.7 and math.isnan(d[2]) and d[3:9] == [None] * 6
    assert [r.i for r in rows][:3] == [-45, 25, None]
    assert [r.f for r in rows] == [-45.0, 25.7, None, None, None, None, None, None, None, None]


# ---- flatten on hand-made reports ----------------------------------------------------

def test_flatten_zips_lists_and_applies_the_pod_rule(spark):
    at = hour(5, 8)
    attrs = band_lists("2G", "AA:01,AA:02,", value="-50")
    attrs["2GRSSI_split"] = "-80,-45"           # one entry short: the MAC list ends in a stray comma
    attrs["2GPodMac_split"] = "PP:01"           # a 2G pod without any 5G pod is dropped
    attrs["2GPodRSSI_split"] = "-60"
    rows = [
        report("acct-1", "GW:01", at, **attrs),
        report("acct-1", "GW:01", at, **{**attrs, "2GRSSI_split": "-45,-80"}),
        report(None, "GW:02", at, **attrs),       # no account: never reaches the client tables
    ]
    reports = reports_frame(spark, rows)
    metrics = {r.clientMac: r for r in tm.client_hour_metrics(tm.require_account(reports)).collect()}
    assert set(metrics) == {"AA:01", "AA:02"}
    assert metrics["AA:01"].rssi == -80.0       # largest text: '-80' beats '-45'
    assert metrics["AA:02"].rssi == -80.0
    assert tm.pod_hour_rssi(tm.require_account(reports)).count() == 0


# ---- sketches against exact answers --------------------------------------------------

def test_approx_distinct_clients_within_bound(spark):
    reports = tb.gateway_reports(spark, data_dir(SF))
    approx_rows = {(r.GW_MODEL, r.day): r.approx_clients
                   for r in approx.approx_distinct_clients_by_model_of(reports).collect()}
    exact = (
        reports.select(tm.dev("firmwareVersion").alias("fw"), "received_hour",
                       F.inline(analytics.listed_macs(analytics.CLIENT_MAC_LISTS)))
        .select(analytics.gateway_model("fw").alias("GW_MODEL"),
                F.to_date(F.col("received_hour")).alias("day"), "mac")
        .groupBy("GW_MODEL", "day").agg(F.count_distinct("mac").alias("n"))
    )
    exact_rows = {(r.GW_MODEL, r.day): r.n for r in exact.collect()}
    assert approx_rows.keys() == exact_rows.keys()
    for k, n in exact_rows.items():
        assert abs(approx_rows[k] - n) <= 0.05 * n + 1


def test_approx_quantiles_rank_bound(spark):
    history = tb.client_hour_history(spark, data_dir(SF))
    got = approx.approx_rssi_quantiles_by_band_of(history).collect()
    values = defaultdict(list)
    for r in history.where("client_type = 'connected_client' AND rssi IS NOT NULL").select(
            "GW_MODEL", "tag", "rssi").collect():
        values[(r.GW_MODEL, r.tag)].append(r.rssi)
    assert {(r.GW_MODEL, r.tag) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.GW_MODEL, r.tag)])
        n = len(xs)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_heavy_clients_match_exact_shares(spark):
    history = tb.client_hour_history(spark, data_dir(SF))
    usage = defaultdict(float)
    total = 0.0
    for r in history.select("clientMac", "packets_sent").collect():
        if r.packets_sent is not None:
            usage[r.clientMac] += r.packets_sent
            total += r.packets_sent
    got = {r.clientMac: r for r in approx.approx_heavy_clients_of(history).collect()}
    for mac, u in usage.items():
        if u >= 0.001 * total:
            assert mac in got
        if u < 0.0009 * total:
            assert mac not in got
    for mac, r in got.items():
        assert abs(r.approx_usage - usage[mac]) <= 0.01 * usage[mac]
        assert abs(r.share - usage[mac] / total) <= 0.01 * usage[mac] / total


# ---- connected components against union-find -------------------------------------------

def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mac = defaultdict(set)
    for gw, mac in pairs:
        by_mac[mac].add(gw)
    for gws in by_mac.values():
        gws = sorted(gws)
        for g in gws[1:]:
            parent[find(g)] = find(gws[0])
    groups = defaultdict(set)
    for gws in by_mac.values():
        if len(gws) > 1:
            for g in gws:
                groups[find(g)].add(g)
    return {g: (min(members), len(members)) for members in groups.values() for g in members}


def test_components_match_union_find(spark):
    history = tb.client_hour_history(spark, data_dir(SF))
    pairs = [(r.deviceSourceId, r.clientMac) for r in history.where(
        "client_type = 'connected_client' AND deviceSourceId IS NOT NULL").select(
        "deviceSourceId", "clientMac").distinct().collect()]
    got = {r.deviceSourceId: (r.component, r.size) for r in graph.shared_device_components_of(history).collect()}
    assert got == _union_find_components(pairs)


def test_components_follow_chains(spark):
    # Made-up gateways: G1-G2 share M1, G2-G3 share M2, G4 alone; a pod link is ignored.
    schema = "deviceSourceId string, clientMac string, client_type string"
    rows = [("G1", "M1", "connected_client"), ("G2", "M1", "connected_client"),
            ("G2", "M2", "connected_client"), ("G3", "M2", "connected_client"),
            ("G4", "M3", "connected_client"), ("G4", "P1", "pod"), ("G5", "P1", "pod"),
            (None, "M1", "connected_client")]
    got = {r.deviceSourceId: (r.component, r.size)
           for r in graph.shared_device_components_of(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"G1": ("G1", 3), "G2": ("G1", 3), "G3": ("G1", 3)}


# ---- laws of the trend, the stream and the jobs ------------------------------------------

def test_trend_rows_equal_single_runs(spark):
    trend = scores.household_score_trend(spark, data_dir(SF))
    for t in (dt.datetime(2026, 4, 28, 5, tzinfo=dt.timezone.utc), scores.DEFAULT_T):
        one = hh.households(scores.detail_at(spark, data_dir(SF), t))
        at_t = trend.where(F.col("run_hour") == F.lit(t)).drop("run_hour")
        assert_same_rows(at_t, spark_rows(one.select(*HOUSEHOLD_KEYS, "HOUSEHOLD_HAPPINESS_INDEX")))


def test_backfill_equals_hour_by_hour_and_resumes(spark):
    out = tempfile.mkdtemp(prefix="wifiq-backfill-")
    first, last = jobs.BACKFILL_FIRST, jobs.BACKFILL_FIRST + dt.timedelta(hours=1)
    done = jobs.backfill(spark, data_dir(SF), out, first, last)
    assert done == [first, last]
    assert jobs.backfill(spark, data_dir(SF), out, first, last) == []
    written = spark.read.parquet(hourly.output_paths(out)["client_hour_history"]).select(*CLIENT_HOUR_COLUMNS)
    reports = tb.gateway_reports(spark, data_dir(SF))
    events = tb.cpe_device_events(spark, data_dir(SF))
    one_by_one = None
    for t in (first, last):
        devices = hourly.inventory_job(events, t.date())
        part = hourly.unify_job(reports, devices, t)
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert_same_rows(written, spark_rows(one_by_one))


def test_quarantine_writes_offending_reports(spark):
    at = hour(5, 8)
    good = band_lists("5G", "AA:01,AA:02")
    short = {**good, "5GRSSI_split": "-40"}              # one entry short
    bad_number = {**good, "5GRSSI_split": "-40, n/a"}    # 'n/a' is not a number
    missing = {k: v for k, v in good.items() if k != "NF_2_split"}
    reports = reports_frame(spark, [
        report("a", "G1", at, **good), report("a", "G1", at, **short),
        report("a", "G2", at, **bad_number), report("a", None, at, **missing),
    ])
    summary = {(r.deviceSourceId, r.tag, r.reason): r.reports
               for r in jobs.list_alignment_quarantine_of(reports).collect()}
    assert summary == {("G1", "5G", "length_mismatch"): 1, ("G2", "5G", "bad_number"): 1,
                       (None, "5G", "null_list"): 1}
    path = os.path.join(tempfile.mkdtemp(prefix="wifiq-quarantine-"), "reports")
    jobs.quarantine_reports(reports, path)
    assert spark.read.parquet(path).count() == 3


def test_schema_change_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="wifiq-schema-")
    spark.createDataFrame([("x", "2026-05-05")], "CM_MAC_ADDR string, event_date string").withColumn(
        "TIER", F.lit(1)
    ).write.parquet(os.path.join(folder, "modem_tier_daily.parquet"))
    with pytest.raises(tb.SchemaMismatch):
        tb.modem_tier_daily(spark, folder)


def test_watermark_drops_late_reports(spark):
    folder = tempfile.mkdtemp(prefix="wifiq-late-")
    path = os.path.join(folder, "gateway_reports.parquet")
    reports_frame(spark, [report("a", "G1", hour(5, 10)), report("a", "G1", hour(5, 12))]).coalesce(1) \
        .write.parquet(path)
    # Arrives later: 09:00 is more than two hours behind 12:00, 11:00 is not.
    reports_frame(spark, [report("a", "G1", hour(5, 9)), report("a", "G2", hour(5, 11))]).coalesce(1) \
        .write.mode("append").parquet(path)
    import wifiq.streaming.queries as q

    original = q.report_stream
    q.report_stream = lambda s, root: q.file_stream(s, root, "gateway_reports", q.GATEWAY_REPORTS, max_files=1)
    try:
        got = {r.received_hour.hour: (r.reports, r.dropped_reports)
               for r in q.stream_watermark_drops(spark, folder).collect()}
    finally:
        q.report_stream = original
    assert got == {10: (1, 0), 12: (1, 0), 9: (0, 1), 11: (1, 0)}


def test_stream_restart_neither_loses_nor_repeats(spark):
    folder = tempfile.mkdtemp(prefix="wifiq-restart-")
    path = os.path.join(folder, "gateway_reports.parquet")
    first = [report("a", "G1", hour(5, 10), **{"2GclientMac_split": "M1,M2"}),
             report("a", "G1", hour(5, 10), **{"2GclientMac_split": "M1,M2"})]
    late = [report("a", "G1", hour(5, 10), **{"5GclientMac_split": "M3"}), report("a", None, hour(5, 9))]
    work = os.path.join(folder, "work")
    target = os.path.join(work, "counts")

    def upsert(batch, batch_id):
        from wifiq.streaming.sinks import upsert_partitions

        upsert_partitions(batch, target, ["deviceSourceId", "received_hour"], "received_hour", work, batch_id)

    def run():
        stream = streams.gateway_hour_counts_stream(streams.report_stream(spark, folder))
        streams.run_to_end(stream, work, batch=upsert)

    reports_frame(spark, first).coalesce(1).write.parquet(path)
    run()
    run()                                    # a restart with nothing new changes nothing
    reports_frame(spark, late).coalesce(1).write.mode("append").parquet(path)
    run()                                    # the restart picks up only the new file
    got = {(r.deviceSourceId, r.received_hour.hour): (r.reports, r.client_entries)
           for r in spark.read.parquet(target).collect()}
    assert got == {("G1", 10): (3, 5), (None, 9): (1, 0)}


def test_rerunning_an_hour_replaces_it_in_every_history(spark):
    out = tempfile.mkdtemp(prefix="wifiq-rerun-")
    paths = jobs.hourly_run(spark, data_dir(SF), out)
    names = ["wide_history", "devices_history", "client_hour_history", "score_history"]
    first = {n: spark.read.parquet(paths[n]).count() for n in names}
    jobs.hourly_run(spark, data_dir(SF), out)
    second = {n: spark.read.parquet(paths[n]).count() for n in names}
    assert first == second and all(v > 0 for v in first.values())
    staged = spark.read.parquet(paths["score_staging"])
    assert staged.select("received_hour").distinct().count() == 1


def test_reporting_gaps_count_silences_at_both_ends(spark):
    # Made-up gateway reporting hours 5 and 6 of the span, twice in hour 5,
    # plus a report outside the span and one without a gateway.
    start = analytics.SPAN_START
    rows = [report("a", "G1", start + dt.timedelta(hours=5)), report("a", "G1", start + dt.timedelta(hours=5)),
            report("a", "G1", start + dt.timedelta(hours=6)), report("a", "G1", start - dt.timedelta(hours=1)),
            report("a", None, start)]
    got = analytics.reporting_gaps_of(reports_frame(spark, rows)).collect()
    assert [(r.deviceSourceId, r.hours_reported, r.missing_hours, r.longest_gap) for r in got] == [("G1", 2, 70, 65)]


def test_rerun_of_needed_hours_replaces_written_hours(spark):
    out = tempfile.mkdtemp(prefix="wifiq-rerun-needed-")
    first = jobs.BACKFILL_FIRST
    jobs.backfill(spark, data_dir(SF), out, first, first)
    history_path = hourly.output_paths(out)["client_hour_history"]
    before = spark.read.parquet(history_path).count()
    hour_of_run = first - dt.timedelta(hours=4)
    needed = spark.createDataFrame([("GW", hour_of_run, 1, True)],
                                   "deviceSourceId string, received_hour timestamp, reports bigint, in_history boolean")
    assert jobs.rerun_hours(spark, data_dir(SF), needed, out) == [first]
    assert spark.read.parquet(history_path).count() == before > 0


def test_wide_table_lists_every_client_and_pod_once_per_band(spark):
    from wifiq.operators.wide import WIDE_COLUMNS

    run_at = dt.datetime(2026, 5, 5, 12, tzinfo=dt.timezone.utc)
    reports = tb.gateway_reports(spark, data_dir(SF))
    wide = hourly.flatten_job(reports, run_at)
    assert wide.columns == WIDE_COLUMNS and len(WIDE_COLUMNS) == 69
    window = tm.require_account(tm.run_window(reports, run_at))
    keys = ["accountSourceId", "deviceSourceId", "received_hour"]
    for band, column in (("2G", "2GclientMac_split"), ("5G", "5GclientMac_split"), ("6G", "6GclientMac_split")):
        listed = wide.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("clientMac")).distinct()
        expected = tm.client_entries(window).where(F.col("tag") == band).select(*keys, "clientMac").distinct()
        assert_same_rows(listed, spark_rows(expected))
    pods = wide.where(F.col("5GPodMac_split").isNotNull()).select(*keys, F.col("5GPodMac_split").alias("clientMac"))
    expected_pods = tm.pod_hour_rssi(window).where(F.col("tag") == "5G").select(*keys, "clientMac")
    assert_same_rows(pods.distinct(), spark_rows(expected_pods))
