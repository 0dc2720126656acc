"""Gateway-hours as versions: what each delivery of reports changed, and what was known after it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.sources.changelog import append_changes, compact, read_changes
from wifiq.sources.tables import table_path
from wifiq.sources.workdir import path_exists, run_folder
from wifiq.streaming.queries import run_to_end

ARRIVALS = "report_id bigint, deviceSourceId string, received_hour timestamp, delivery bigint"
KEYS = ["deviceSourceId", "received_hour"]
#: Deliveries that one micro-batch takes at most.
DELIVERIES_AT_ONCE = 32
COMPACTED_FILES = 8


def land_deliveries(arrivals: DataFrame, folder: str) -> None:
    """Write a log of arrivals as the collector delivers it, one file for each delivery."""
    arrivals.repartition("delivery").write.mode("overwrite").partitionBy("delivery").parquet(folder)


def record_deliveries(spark: SparkSession, delivered: str, store: str, folder: str, at_once: int = DELIVERIES_AT_ONCE) -> None:
    """Add what new deliveries changed to `store`: how many reports each brought for a gateway-hour.

    A change is a count of its own, so no earlier state is read or rewritten.
    Progress is kept in `folder`: called again, it takes only new deliveries,
    and a micro-batch that a stop cut off replaces its own files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.groupBy(*KEYS, "delivery").agg(F.count(F.lit(1)).alias("reports")), store, batch_id)

    stream = spark.readStream.schema(ARRIVALS).option("maxFilesPerTrigger", at_once).parquet(delivered)
    run_to_end(stream, folder, batch=handle, output_mode="append")


def versions(changes: DataFrame) -> DataFrame:
    """Every version of every gateway-hour, with its reports so far and the delivery that replaced it.

    A delivery may be spread over several changes.  The window holds the
    deliveries of one gateway-hour, which lateness bounds.
    """
    by_delivery = Window.partitionBy(*KEYS).orderBy("delivery")
    made = changes.groupBy(*KEYS, "delivery").agg(F.sum("reports").alias("_new"))
    return made.select(
        *KEYS, F.row_number().over(by_delivery).cast("bigint").alias("version"), "delivery",
        F.sum("_new").over(by_delivery).alias("reports"), F.lead("delivery").over(by_delivery).alias("replaced_by"))


def known_after(changes: DataFrame, delivery: int) -> DataFrame:
    """The gateway-hours as they stood after a delivery: their version and reports."""
    return changes.where(F.col("delivery") <= delivery).groupBy(*KEYS).agg(
        F.count_distinct("delivery").alias("version"), F.sum("reports").alias("reports"))


def gateway_hour_versions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Versions of all gateway-hours, from the log of arrivals replayed delivery by delivery."""
    folder = folder or run_folder(spark, "gateway-hour-versions")
    delivered, store = os.path.join(folder, "delivered"), os.path.join(folder, "store")
    if not path_exists(spark, os.path.join(delivered, "_SUCCESS")):
        land_deliveries(spark.read.parquet(table_path(root, "report_arrivals")), delivered)
    record_deliveries(spark, delivered, store, folder)
    compact(spark, store, KEYS, COMPACTED_FILES)
    return versions(read_changes(spark, store))
