"""The hourly chain as runnable jobs, with backfill, history maintenance and checks.

Each job writes its staging table (this run only) and merges the run into
history by dynamic partition overwrite, so a rerun of an hour replaces that
hour instead of appending a second copy.  The (spark, tables folder)
functions run a job into a new folder under the session's checkpoint folder
and return what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.config import DEFAULT_RUN, RunConfig
from wifiq.functions.text import DECIMAL_PATTERN, row_digest
from wifiq.functions.timeutil import as_utc, hour_literal, instant_range, instants, run_instant
from wifiq.operators import clients as cl
from wifiq.operators import devices as dv
from wifiq.operators import telemetry as tm
from wifiq.operators.household import score_detail, score_report
from wifiq.operators.wide import WIDE_COLUMNS, wide_hourly
from wifiq.plans import hourly
from wifiq.plans.corrections import partitioned_history, rerun_gateway_hours
from wifiq.plans.scores import runs_at
from wifiq.schemas import BAND_LISTS, CLIENT_HOUR_COLUMNS, SCORE_COLUMNS
from wifiq.sources import sinks
from wifiq.sources import tables as tb
from wifiq.sources.workdir import materialize, path_exists, run_folder

UTC = dt.timezone.utc
# Default backfill: the first four run hours of 2026-05-05.
BACKFILL_FIRST = dt.datetime(2026, 5, 5, 0, tzinfo=UTC)
BACKFILL_LAST = dt.datetime(2026, 5, 5, 3, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)
KNOWN_FAMILY_PREFIXES = ("TG3482", "CGM414", "CGM433", "TG4482", "CGM498")


def _default_run_at() -> dt.datetime:
    return run_instant(hourly.DEFAULT_RUN_DATE, hourly.DEFAULT_RUN_HOUR)


# ---- one run ------------------------------------------------------------------

def hourly_run(spark: SparkSession, root: str, out_root: str, run_date=hourly.DEFAULT_RUN_DATE,
               hour: int = hourly.DEFAULT_RUN_HOUR, cfg: RunConfig = DEFAULT_RUN) -> dict[str, str]:
    """Flatten, inventory, unify and score for one run, in that order.

    Scoring reads the client-hour history given in `root`, with the
    gateway-hours that this chain has written in place of its own.
    """
    run_at = run_instant(run_date, hour)
    reports = tb.gateway_reports(spark, root)
    events = tb.cpe_device_events(spark, root)
    paths = hourly.output_paths(out_root)
    hourly.run_flatten(reports, run_at, out_root, cfg)
    hourly.run_inventory(events, run_date, out_root, cfg)
    devices = spark.read.parquet(paths["devices_staging"])
    hourly.run_unify(reports, devices, run_at, out_root, cfg)
    hourly.run_score(scoring_rows(spark, root, out_root, [run_at], cfg).drop("run_hour"), run_at, out_root, cfg)
    return paths


def scoring_rows(spark: SparkSession, root: str, out_root: str, runs: list[dt.datetime],
                 cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The client-hour rows that each run scores, tagged with its `run_hour`.

    A run at T sees what the chain has written up to T - lag, however many
    later hours are there by now.  A gateway-hour written by the chain stands
    in for the same gateway-hour of the given history, so none counts twice.
    """
    written = sinks.read_history(spark, hourly.output_paths(out_root)["client_hour_history"], CLIENT_HOUR_COLUMNS)
    seen = F.col("received_hour") <= F.col("run_hour") - F.expr(f"INTERVAL {int(cfg.lag_hours)} HOURS")
    keys = ["accountSourceId", "deviceSourceId", "received_hour"]
    redone = written.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    given = runs_at(tb.client_hour_history(spark, root), runs, cfg.score.window_hours)
    same = seen
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    own = runs_at(written, runs, cfg.score.window_hours).where(seen)
    return given.join(redone, same, "left_anti").unionByName(own)


def flatten_hour_wide(spark: SparkSession, root: str) -> DataFrame:
    """Flatten job for the default run: the wide staging table it wrote."""
    out = run_folder(spark, "flatten")
    hourly.run_flatten(tb.gateway_reports(spark, root), _default_run_at(), out)
    return spark.read.parquet(hourly.output_paths(out)["wide_staging"])


def unify_client_hour(spark: SparkSession, root: str) -> DataFrame:
    """Unify job for the default run: the client-hour staging table it wrote."""
    out = run_folder(spark, "unify")
    paths = hourly.output_paths(out)
    hourly.run_inventory(tb.cpe_device_events(spark, root), hourly.DEFAULT_RUN_DATE, out)
    devices = spark.read.parquet(paths["devices_staging"])
    hourly.run_unify(tb.gateway_reports(spark, root), devices, _default_run_at(), out)
    return spark.read.parquet(paths["client_hour_staging"]).select(*CLIENT_HOUR_COLUMNS)


def hourly_run_entry(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain for the default run; returns the score staging table."""
    out = run_folder(spark, "hourly")
    paths = hourly_run(spark, root, out)
    return spark.read.parquet(paths["score_staging"]).select(*SCORE_COLUMNS)


# ---- many runs in one plan ----------------------------------------------------

def run_hours(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    out, t = [], as_utc(first)
    while t <= as_utc(last):
        out.append(t)
        t += HOUR
    return out


def written_hours(spark: SparkSession, history_path: str, first: dt.datetime | None = None,
                  last: dt.datetime | None = None) -> set[dt.datetime]:
    """Hours present in a history partitioned by hour, optionally within first..last.

    Only the partition column is read, so this lists directories and footers
    rather than data.
    """
    if not path_exists(spark, history_path):
        return set()
    hours = spark.read.parquet(history_path).select(F.timestamp_seconds(F.col(sinks.HOUR_PARTITION) * 3600).alias("hour"))
    if first is not None and last is not None:
        hours = hours.where(F.col("hour").between(hour_literal(first), hour_literal(last)))
    return set(instants(hours, "hour"))


def backfill(spark: SparkSession, root: str, out_root: str, first: dt.datetime = BACKFILL_FIRST,
             last: dt.datetime = BACKFILL_LAST, cfg: RunConfig = DEFAULT_RUN) -> list[dt.datetime]:
    """Run hours first..last of the chain in one plan per job; returns the runs done.

    Runs already in the output score history are skipped, so a backfill
    stopped part-way resumes at the first run not yet written.  Each job is
    one Spark job committing all its partitions at the end and replacing the
    partitions it writes, so redoing a run after a stop is harmless.  Every grouping key holds the
    report hour, each row looks up the inventory of its own run date, and each
    run scores only what was written by its time, so the result equals
    hour-by-hour runs.
    """
    paths = hourly.output_paths(out_root)
    done = written_hours(spark, paths["score_history"], first, last)
    todo = [t for t in run_hours(first, last) if t not in done]
    return run_many(spark, root, out_root, todo, cfg)


def run_many(spark: SparkSession, root: str, out_root: str, todo: list[dt.datetime],
             cfg: RunConfig = DEFAULT_RUN) -> list[dt.datetime]:
    """Run the chain for the listed run instants in one plan per job, replacing them in history."""
    todo = sorted(as_utc(t) for t in todo)
    if not todo:
        return []
    ingest_many(spark, root, out_root, todo, cfg)
    detail = score_detail(scoring_rows(spark, root, out_root, todo, cfg), ["run_hour"], cfg.score)
    scores = score_report(detail, F.col("run_hour"))
    sinks.replace_partitions(scores, hourly.output_paths(out_root)["score_history"], "received_hour", SCORE_COLUMNS)
    return todo


def ingest_many(spark: SparkSession, root: str, out_root: str, todo: list[dt.datetime],
                cfg: RunConfig = DEFAULT_RUN) -> None:
    """Flatten, inventory and unify for the listed run instants (sorted), replacing their hours in history."""
    paths = hourly.output_paths(out_root)
    lag = dt.timedelta(hours=cfg.lag_hours)
    reports = tb.gateway_reports(spark, root)
    lo, hi = todo[0] - lag, todo[-1] - lag
    wanted = [hour_literal(t - lag) for t in todo]
    window = tm.require_account(reports.where(
        (F.col("received_hour") >= hour_literal(lo)) & (F.col("received_hour") <= hour_literal(hi))
        & F.col("received_hour").isin(*wanted)
    ))
    # Inventory: every snapshot date any of these runs uses.
    dates = sorted({(t.date() - dt.timedelta(days=cfg.inventory_lag_days)) for t in todo})
    events = tb.cpe_device_events(spark, root).where(F.col("received_date").isin(*dates))
    devices = dv.flatten_devices(events)
    sinks.replace_partitions(devices, paths["devices_history"], "received_date")
    sinks.replace_partitions(wide_hourly(window, cfg.flatten), paths["wide_history"], "received_hour", WIDE_COLUMNS)
    dimension = dv.device_dimension(spark.read.parquet(paths["devices_history"]).where(
        F.col("received_date").isin(*dates)))
    unified = cl.unify_client_hour(window, dimension, cfg.lag_hours, cfg.inventory_lag_days, cfg.flatten)
    sinks.replace_partitions(unified, paths["client_hour_history"], "received_hour", CLIENT_HOUR_COLUMNS)


def backfill_hour_range(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the default run hours; returns the client-hour rows written."""
    out = run_folder(spark, "backfill")
    backfill(spark, root, out)
    return spark.read.parquet(hourly.output_paths(out)["client_hour_history"]).select(*CLIENT_HOUR_COLUMNS)


# ---- history maintenance --------------------------------------------------------

def without_copies(history: DataFrame) -> DataFrame:
    """Each distinct client-hour row once, values unchanged."""
    return history.select(*CLIENT_HOUR_COLUMNS).distinct()


def history_rerun_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite a partitioned copy of the client-hour history without rerun copies; returns its rows."""
    folder = run_folder(spark, "history-dedupe")
    path = partitioned_history(spark, root, folder)
    dedupe_history_in_place(spark, path, folder)
    return sinks.read_history(spark, path, CLIENT_HOUR_COLUMNS)


def dedupe_history_in_place(spark: SparkSession, history_path: str, scratch: str) -> list[dt.datetime]:
    """Rewrite only the hours of a partitioned history that hold copies.

    Copies come from whole gateway-hours appended twice, so the hours to fix
    are found first; only those partitions are de-duplicated, staged in
    `scratch` and swapped in by dynamic partition overwrite.  Hours without
    copies are never rewritten.
    """
    history = spark.read.parquet(history_path)
    dup_hours = instants(history.groupBy(*history.columns).count().where(F.col("count") > 1), "received_hour")
    if not dup_hours:
        return []
    fixed = without_copies(history.where(F.col("received_hour").isin(*[hour_literal(h) for h in dup_hours])))
    staged = os.path.join(scratch, "dedupe_staging")
    sinks.replace_table(fixed, staged)
    sinks.replace_partitions(spark.read.parquet(staged), history_path, "received_hour", CLIENT_HOUR_COLUMNS)
    return dup_hours


def rerun_needed_hours_of(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Gateway-hours of reports at or before the latest history hour, and whether history has them."""
    span = instant_range(history, "received_hour")
    rows = reports.where(F.col("received_hour") <= hour_literal(span[1]) if span else F.lit(False))
    counts = rows.groupBy(tm.dev("deviceSourceId").alias("deviceSourceId"), "received_hour").agg(
        F.count(F.lit(1)).alias("reports")
    )
    have = history.where(F.col("deviceSourceId").isNotNull()).select(
        F.col("deviceSourceId").alias("_gw"), F.col("received_hour").alias("_hour"), F.lit(True).alias("_in")
    ).distinct()
    j = counts.join(have, (counts["deviceSourceId"] == have["_gw"]) & (counts["received_hour"] == have["_hour"]), "left")
    return j.select("deviceSourceId", "received_hour", "reports",
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_history"))


def rerun_needed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Straggling gateway-hours at or before the latest history hour, rerun and replaced in a copy of the history."""
    needed = materialize(rerun_needed_hours_of(tb.gateway_reports(spark, root), tb.client_hour_history(spark, root)), "needed-hours")
    folder = run_folder(spark, "rerun")
    rerun_gateway_hours(spark, root, needed, partitioned_history(spark, root, folder), os.path.join(folder, "staged"))
    return needed


def runs_of_hours(needed: DataFrame, cfg: RunConfig = DEFAULT_RUN) -> list[dt.datetime]:
    """Run instants that ingest the report hours listed in `needed`; only the hours reach the driver."""
    return [h + dt.timedelta(hours=cfg.lag_hours) for h in instants(needed, "received_hour")]


def rerun_hours(spark: SparkSession, root: str, needed: DataFrame, out_root: str,
                cfg: RunConfig = DEFAULT_RUN) -> list[dt.datetime]:
    """Rerun the whole chain for the report hours listed in `needed`, replacing them in history.

    Each hour is rerun even when already written, since late reports are the
    reason to rerun it.
    """
    return run_many(spark, root, out_root, runs_of_hours(needed, cfg), cfg)


def scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """Scoring job for its default run: replaces the staging table, merges into history, returns the staging rows."""
    out = run_folder(spark, "score")
    hourly.run_score(tb.client_hour_history(spark, root), hourly.DEFAULT_SCORE_AT, out)
    return spark.read.parquet(hourly.output_paths(out)["score_staging"]).select(*SCORE_COLUMNS)


def inventory_run(spark: SparkSession, root: str) -> DataFrame:
    """Inventory job for its default run date: writes staging and history, returns the staging rows."""
    out = run_folder(spark, "inventory")
    hourly.run_inventory(tb.cpe_device_events(spark, root), hourly.DEFAULT_RUN_DATE, out)
    return spark.read.parquet(hourly.output_paths(out)["devices_staging"])


# ---- checks on the raw feed ------------------------------------------------------

def _split(name: str) -> Column:
    return F.split(tm.attr(name), ",")


def band_problems(band: str) -> Column:
    """Array of reasons this report's band lists are malformed (empty when fine)."""
    lists = BAND_LISTS[band]
    mac = tm.attr(lists["clientMac"])
    others = [src for m, src in lists.items() if m != "clientMac"]
    numeric = [src for m, src in lists.items() if m not in ("clientMac", "channel_width")]
    any_null = F.lit(False)
    for src in others:
        any_null = any_null | tm.attr(src).isNull()
    n = F.size(_split(lists["clientMac"]))
    mismatch = F.lit(False)
    for src in others:
        mismatch = mismatch | (tm.attr(src).isNotNull() & (F.size(_split(src)) != n))
    bad = F.lit(False)
    for src in numeric:
        bad = bad | F.coalesce(
            F.exists(_split(src), lambda e: (e != "") & ~F.trim(e).rlike(DECIMAL_PATTERN)), F.lit(False)
        )
    reasons = F.array(
        F.when(any_null, F.lit("null_list")),
        F.when(mismatch, F.lit("length_mismatch")),
        F.when(bad, F.lit("bad_number")),
    )
    active = mac.isNotNull() & (mac != "")
    return F.when(active, F.filter(reasons, lambda r: r.isNotNull())).otherwise(F.array().cast("array<string>"))


def report_problems() -> Column:
    """(tag, reason) structs of every malformed band list of a report."""
    def tagged(band: str) -> Column:
        return F.transform(band_problems(band), lambda r: F.struct(F.lit(band).alias("tag"), r.alias("reason")))

    return F.flatten(F.array(*[tagged(b) for b in BAND_LISTS]))


def list_alignment_quarantine_of(reports: DataFrame) -> DataFrame:
    rows = reports.select(tm.dev("deviceSourceId").alias("deviceSourceId"), "received_hour",
                          F.inline(report_problems()))
    return rows.groupBy("deviceSourceId", "received_hour", "tag", "reason").agg(
        F.count(F.lit(1)).alias("reports")
    )


def quarantine_reports(reports: DataFrame, path: str) -> None:
    """Write each offending report unchanged, with its (band, reason) list, to `path`."""
    flagged = reports.withColumn("quarantine_reasons", report_problems()).where(F.size("quarantine_reasons") > 0)
    flagged.write.mode("overwrite").parquet(path)


def list_alignment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed client lists and count them per gateway-hour, band and reason."""
    reports = tb.gateway_reports(spark, root)
    quarantine_reports(reports, os.path.join(run_folder(spark, "quarantine"), "reports"))
    return list_alignment_quarantine_of(reports)


def telemetry_read_validate_of(reports: DataFrame) -> DataFrame:
    """Per hour: reports, exact repeats and rows failing basic checks."""
    fw = tm.dev("firmwareVersion")
    known = F.substring(fw, 1, 6).isin(*KNOWN_FAMILY_PREFIXES)
    misaligned = F.lit(False)
    for lists in BAND_LISTS.values():
        mac = tm.attr(lists["clientMac"])
        n = F.size(_split(lists["clientMac"]))
        for m, src in lists.items():
            if m != "clientMac":
                misaligned = misaligned | (
                    mac.isNotNull() & tm.attr(src).isNotNull() & (F.size(_split(src)) != n)
                )
    stats = reports.groupBy("received_hour").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(tm.dev("accountSourceId").isNull(), 1)).alias("null_account"),
        F.count(F.when(tm.dev("deviceSourceId").isNull(), 1)).alias("null_gateway"),
        F.count(F.when(fw.isNull() | ~known, 1)).alias("unknown_family"),
        F.count(F.when(misaligned, 1)).alias("misaligned"),
    )
    repeats = (
        reports.groupBy("received_hour", row_digest("device", "RAWATTRIBUTES", "RDKBEVENTS").alias("_d")).count()
        .groupBy(F.col("received_hour").alias("_hour"))
        .agg(F.sum(F.col("count") - 1).alias("exact_repeats"))
    )
    j = stats.join(repeats, stats["received_hour"] == repeats["_hour"], "left")
    return j.select(
        "received_hour", "reports",
        F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        "null_account", "null_gateway", "unknown_family", "misaligned",
    )


def telemetry_read_validate(spark: SparkSession, root: str) -> DataFrame:
    """Reads reports against the declared schema (failing on a type change) and checks them."""
    return telemetry_read_validate_of(tb.read_table(spark, root, "gateway_reports", validate=True))

