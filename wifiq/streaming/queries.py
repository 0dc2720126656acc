"""Structured Streaming versions of the hourly computations.

Reports (or client-hour rows) are read as a file stream.  Aggregations keep
their state in the checkpoint and emit changed groups in update mode; a
foreachBatch sink then upserts those groups into a partitioned table, so late
rows update the hours they belong to and a restart from the checkpoint
neither loses nor double counts rows.  The (spark, tables folder) functions
run a stream over everything available (trigger availableNow), wait for it,
and return the final table.  Each keeps its checkpoint and tables in `folder`:
calling it again with the same one goes on where the last run stopped, and
without one it starts afresh under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiq.config import DEFAULT_SCORE, ScoreConfig
from wifiq.functions.text import row_digest
from wifiq.functions.timeutil import hour_literal, instant_range, utc_date
from wifiq.operators import telemetry as tm
from wifiq.plans.analytics import CLIENT_MAC_LISTS, listed_macs
from wifiq.plans.scores import household_scores_between
from wifiq.schemas import CLIENT_HOUR, GATEWAY_REPORTS, HOUSEHOLD_KEYS
from wifiq.sources.tables import table_path
from wifiq.sources.workdir import is_folder, path_exists, run_folder
from wifiq.streaming.sinks import read_table_or_empty, upsert_partitions, write_batch_partition

ERROR_ALERT_TOTAL = 100
REBOOT_HOURS_MIN = 2
LATENESS_HOURS = 2

ALERT_SCHEMA = "deviceSourceId string, received_hour timestamp, total bigint, events bigint, batch_id bigint"
PROGRESS_SCHEMA = "max_hour timestamp, batch_id bigint"
COUNTS_SCHEMA = "received_hour timestamp, n bigint, batch_id bigint"
STORED_ROWS = T.StructType([*CLIENT_HOUR.fields, T.StructField("batch_id", T.LongType())])


# ---- sources ----------------------------------------------------------------------

def file_stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table under `root` as a stream of its Parquet files.

    A table stored as a folder streams that folder; a table stored as one
    file streams the folder around it, filtered to that file's name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def report_stream(spark: SparkSession, root: str) -> DataFrame:
    return file_stream(spark, root, "gateway_reports", GATEWAY_REPORTS)


def history_stream(spark: SparkSession, root: str) -> DataFrame:
    return file_stream(spark, root, "client_hour_history", CLIENT_HOUR)


def run_to_end(stream: DataFrame, folder: str, *, batch: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "update", sink_path: str | None = None) -> None:
    """Run a stream over all data available now, with its checkpoint in `folder`."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")
    )
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer.trigger(availableNow=True).start().awaitTermination()


# ---- per gateway-hour counts ----------------------------------------------------------

def gateway_hour_counts_stream(reports: DataFrame) -> DataFrame:
    """Reports and listed client MACs per gateway and one-hour event-time window."""
    rows = reports.select(
        tm.dev("deviceSourceId").alias("deviceSourceId"),
        "received_hour",
        F.size(listed_macs(CLIENT_MAC_LISTS)).cast("bigint").alias("n"),
    )
    return rows.groupBy("deviceSourceId", F.window("received_hour", "1 hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("n").alias("client_entries")
    ).select("deviceSourceId", F.col("window.start").alias("received_hour"), "reports", "client_entries")


def stream_gateway_hour_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Reports and listed clients per gateway-hour, late reports added to their own hour."""
    folder = folder or run_folder(spark, "stream-gateway-hour-counts")
    target = os.path.join(folder, "counts")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, target, ["deviceSourceId", "received_hour"], "received_hour", folder, batch_id)

    stream = gateway_hour_counts_stream(report_stream(spark, root))
    run_to_end(stream, folder, batch=upsert)
    return read_table_or_empty(spark, target, stream.schema).select("deviceSourceId", "received_hour", "reports", "client_entries")


# ---- alerts ---------------------------------------------------------------------------

def error_totals_stream(reports: DataFrame) -> DataFrame:
    errors = tm.wifi_errors()
    rows = reports.where(tm.dev("deviceSourceId").isNotNull()).select(
        tm.dev("deviceSourceId").alias("deviceSourceId"),
        "received_hour",
        F.inline(F.transform(errors, lambda e: F.struct(e["eventCount"].alias("eventCount")))),
    )
    return rows.groupBy("deviceSourceId", "received_hour").agg(
        F.sum("eventCount").alias("total"), F.count(F.lit(1)).alias("events")
    )


def stream_error_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Gateway-hours whose Wi-Fi error counts reach 100, each alerted once.

    Totals are upserted as they grow; an alert is appended (as its batch's
    partition, so a replayed batch rewrites rather than repeats it) the first
    time a gateway-hour crosses the limit.  The result pairs each alert with
    the gateway-hour's final total.
    """
    folder = folder or run_folder(spark, "stream-error-alerts")
    totals = os.path.join(folder, "totals")
    alerts = os.path.join(folder, "alerts")
    keys = ["deviceSourceId", "received_hour"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        crossed = batch.where(F.col("total") >= ERROR_ALERT_TOTAL).select(*keys, "total", "events")
        if path_exists(spark, alerts):
            earlier = read_table_or_empty(spark, alerts, ALERT_SCHEMA).where(F.col("batch_id") != batch_id).select(*keys)
            crossed = crossed.join(earlier, keys, "left_anti")
        write_batch_partition(crossed, alerts, batch_id)
        upsert_partitions(batch, totals, keys, "received_hour", folder, batch_id)

    run_to_end(error_totals_stream(report_stream(spark, root)), folder, batch=handle)
    final = read_table_or_empty(spark, totals, ALERT_SCHEMA).select(*keys, "total", "events")
    raised = read_table_or_empty(spark, alerts, ALERT_SCHEMA).select(*keys).distinct()
    return raised.join(final, keys)


def reboot_hours_stream(reports: DataFrame) -> DataFrame:
    rows = reports.where(
        tm.dev("deviceSourceId").isNotNull() & tm.attr("rdkb_rebootreason_split").isNotNull()
    ).select(tm.dev("deviceSourceId").alias("deviceSourceId"), "received_hour")
    return rows.groupBy("deviceSourceId", "received_hour").agg(F.count(F.lit(1)).alias("reboot_reports"))


def reboot_alerts_of(hours: DataFrame) -> DataFrame:
    """Gateways with reboots in two or more distinct hours of one UTC day."""
    return hours.groupBy("deviceSourceId", utc_date("received_hour").alias("day")).agg(
        F.count(F.lit(1)).alias("reboot_hours"), F.sum("reboot_reports").alias("reboot_reports")
    ).where(F.col("reboot_hours") >= REBOOT_HOURS_MIN)


def stream_reboot_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Gateways that rebooted in two or more hours of a day, from the report stream."""
    folder = folder or run_folder(spark, "stream-reboot-alerts")
    target = os.path.join(folder, "reboot_hours")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, target, ["deviceSourceId", "received_hour"], "received_hour", folder, batch_id)

    stream = reboot_hours_stream(report_stream(spark, root))
    run_to_end(stream, folder, batch=upsert)
    return reboot_alerts_of(read_table_or_empty(spark, target, stream.schema))


# ---- de-duplication ----------------------------------------------------------------------

def drop_repeated_reports(reports: DataFrame) -> DataFrame:
    """Keep the first delivery of each distinct report, however late a repeat arrives.

    The streaming state holds a SHA-256 digest of each report's full content
    (every field, nested ones included, NULL kept apart from any value)
    instead of the report itself, so it stays small however wide reports
    are; the output rows are the reports unchanged.
    """
    return reports.withColumn("_digest", row_digest(*reports.columns)).dropDuplicates(["_digest"]).drop("_digest")


def stream_dedupe_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Drop exact repeated deliveries; count distinct and dropped reports per hour.

    The de-duplicated reports go to a file sink, whose commit log makes each
    row appear once even across restarts; raw counts per hour are upserted
    by a second query over the same stream.
    """
    folder = folder or run_folder(spark, "stream-dedupe-reports")
    deduped_path = os.path.join(folder, "reports")
    counts_path = os.path.join(folder, "raw_counts")
    run_to_end(drop_repeated_reports(report_stream(spark, root)), os.path.join(folder, "dedupe"),
               output_mode="append", sink_path=deduped_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, counts_path, ["received_hour"], "received_hour", folder, batch_id)

    raw = report_stream(spark, root).groupBy("received_hour").agg(F.count(F.lit(1)).alias("rows"))
    run_to_end(raw, os.path.join(folder, "counts"), batch=upsert)
    distinct = spark.read.parquet(deduped_path).groupBy("received_hour").agg(
        F.count(F.lit(1)).alias("distinct_reports")
    )
    raw_counts = read_table_or_empty(spark, counts_path, raw.schema).select(F.col("received_hour").alias("_h"), "rows")
    return distinct.join(raw_counts, distinct["received_hour"] == raw_counts["_h"]).select(
        "received_hour", "distinct_reports", (F.col("rows") - F.col("distinct_reports")).alias("repeats_dropped")
    )


# ---- streaming flatten ---------------------------------------------------------------------

CLIENT_KEYS = ["accountSourceId", "deviceSourceId", "clientMac", "tag", "received_hour"]


def client_hour_merge_stream(reports: DataFrame) -> DataFrame:
    """Per-client hourly metrics, updated as reports arrive, every hour of the stream."""
    entries = tm.client_entries(tm.require_account(reports))
    return entries.groupBy(*CLIENT_KEYS).agg(*tm.client_metric_aggregates(with_counters=False)).select(
        *CLIENT_KEYS, *tm.SIGNAL_METRICS
    )


def stream_client_hour_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming flatten that upserts each client-hour as late reports arrive."""
    folder = folder or run_folder(spark, "stream-client-hour-merge")
    target = os.path.join(folder, "client_hour")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, target, CLIENT_KEYS, "received_hour", folder, batch_id)

    stream = client_hour_merge_stream(report_stream(spark, root))
    run_to_end(stream, folder, batch=upsert)
    return read_table_or_empty(spark, target, stream.schema).select(*CLIENT_KEYS, *tm.SIGNAL_METRICS)


# ---- sliding household scores ------------------------------------------------------------


# ---- lateness limit ------------------------------------------------------------------------

def stream_watermark_drops(spark: SparkSession, root: str, lateness_hours: int = LATENESS_HOURS,
                           folder: str | None = None) -> DataFrame:
    """Hourly report counts with a lateness limit, recording the reports dropped as too late.

    The limit follows the usual watermark rule: a batch drops reports older
    than the latest report hour of earlier batches minus the limit.  The
    latest hour seen is kept per batch beside the counts, so a restart picks
    up the same limit.  Returns, per report hour, the counted and dropped
    reports.
    """
    folder = folder or run_folder(spark, "stream-watermark-drops")
    counts_path = os.path.join(folder, "counts")
    dropped_path = os.path.join(folder, "dropped")
    progress_path = os.path.join(folder, "progress")

    def handle(batch: DataFrame, batch_id: int) -> None:
        limit = None
        if path_exists(spark, progress_path):
            earlier = read_table_or_empty(spark, progress_path, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
            span = instant_range(earlier, "max_hour")
            if span is not None:
                limit = hour_literal(span[1] - dt.timedelta(hours=lateness_hours))
        late = F.lit(False) if limit is None else F.col("received_hour") < limit
        marked = batch.withColumn("_late", late).persist()
        try:
            write_batch_partition(marked.where("_late").drop("_late"), dropped_path, batch_id)
            fresh = marked.where(~F.col("_late")).groupBy("received_hour").agg(F.count(F.lit(1)).alias("n"))
            write_batch_partition(fresh, counts_path, batch_id)
            write_batch_partition(batch.agg(F.max("received_hour").alias("max_hour")), progress_path, batch_id)
        finally:
            marked.unpersist()

    run_to_end(report_stream(spark, root), folder, batch=handle, output_mode="append")
    counts = read_table_or_empty(spark, counts_path, COUNTS_SCHEMA).groupBy("received_hour").agg(F.sum("n").alias("reports"))
    dropped = read_table_or_empty(spark, dropped_path, "received_hour timestamp, batch_id bigint").groupBy(F.col("received_hour").alias("_h")).agg(
        F.count(F.lit(1)).alias("dropped_reports")
    )
    j = counts.join(dropped, counts["received_hour"] == dropped["_h"], "full")
    return j.select(
        F.coalesce("received_hour", "_h").alias("received_hour"),
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce("dropped_reports", F.lit(0)).cast("bigint").alias("dropped_reports"),
    )
