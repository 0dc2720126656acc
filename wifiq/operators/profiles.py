"""Client profiles over the trailing window.

A profile summarises one client at one gateway identity over the window: the
lower median of each signal metric, sums of traffic, retransmissions and
reboots, and the device labels of its latest row.  `run_cols` lets one plan
profile many run hours at once (each row tagged with the run it belongs to).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiq.config import DEFAULT_SCORE, TIER_LOW_MAX, TIER_MIDDLE_MAX, ScoreConfig
from wifiq.functions.numeric import lower_median
from wifiq.functions.timeutil import as_utc, hour_literal
from wifiq.operators import windows
from wifiq.schemas import PROFILE_KEYS

# Sent to the tasks with the plan, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(windows)

LABELS = ["deviceType", "deviceModel", "streamingDevice", "brand"]
MEDIANS = {
    "med_rssi": "rssi",
    "noise": "noise",
    "med_snr": "snr",
    "med_maxtx": "maxtx",
    "med_tx": "tx",
    "med_maxrx": "maxrx",
    "med_rx": "rx",
    "channel_utilization": "channel_utilization",
}
SUMS = {"sum_usage": "packets_sent", "sum_retransmissions": "retransmissions", "sum_reboot": "reboot"}
#: Run hours whose windows are cut from one group of a client's rows.
STRETCH = 72


def trailing_window(history: DataFrame, end: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows from end - hours to end, both included (up to hours + 1 buckets).

    Literal bounds on the stored column reach the scan as pushed filters.
    """
    end = as_utc(end)
    lo = hour_literal(end - dt.timedelta(hours=hours))
    return history.where((F.col("received_hour") >= lo) & (F.col("received_hour") <= hour_literal(end)))


def exact_number_text(name: str) -> Column:
    """A number as text that is equal for equal numbers: 0.0 and -0.0 together, NaN as one value."""
    return F.when(F.col(name) == 0, F.lit("0")).otherwise(F.col(name).cast("string"))


def client_profiles(history: DataFrame, run_cols: Sequence[str] = (), per_mac: bool = False) -> DataFrame:
    """One row per run, gateway identity, MAC and reported client count.

    With per_mac the reported client count is not a key: one row per MAC,
    carrying the largest count.

    The latest row of a group (largest hour, then band, then client kind)
    supplies its labels; among tied rows each label takes its smallest value.
    The window and the aggregate share one hash partitioning on the group
    keys, so this costs a single shuffle.
    """
    # Floating-point group keys are normalised by the aggregate but not by a
    # window, which would make Spark shuffle twice; grouping on an exact text
    # form of total_clients (0.0 and -0.0 together, NaN as one value) keeps
    # a single partitioning.
    tc_key = F.lit("") if per_mac else exact_number_text("total_clients")
    # A 64-bit hash of the keys leads them: sorting for the window and the
    # aggregate then compares one number first instead of ten texts.  The
    # hash is a function of the keys, so the groups are unchanged.
    group = [*run_cols, *PROFILE_KEYS[:-1], "_tc"]
    keys = ["_kh", *group]
    order = F.struct("received_hour", "tag", "client_type")
    rows = history.withColumn("_tc", tc_key).withColumn("_kh", F.xxhash64(*group))
    rows = rows.withColumn("_latest", F.max(order).over(Window.partitionBy(*keys)))
    is_latest = order == F.col("_latest")
    out = rows.groupBy(*keys).agg(
        F.max("total_clients").alias("total_clients"),
        *[lower_median(src).alias(name) for name, src in MEDIANS.items()],
        F.sum("packets_sent").alias("sum_usage"),
        F.sum("retransmissions").alias("sum_retransmissions"),
        F.sum("reboot").cast("bigint").alias("sum_reboot"),
        F.max("channel_width").alias("channel_width"),
        F.max("tag").alias("tag"),
        F.max("client_type").alias("client_type"),
        F.count(F.lit(1)).alias("rows"),
        *[F.min(F.when(is_latest, F.col(c))).alias(f"raw_{c}") for c in LABELS],
    )
    return out.drop("_tc", "_kh").withColumn("med_snr", F.col("med_snr").cast("int"))


def sliding_profiles(history: DataFrame, first: dt.datetime, last: dt.datetime, hours: int = 24,
                     run_cols: Sequence[str] = (), per_mac: bool = False) -> DataFrame:
    """What `client_profiles` gives for every run hour first..last, each over its own trailing window.

    A row belongs to up to hours + 1 runs, but it isn't copied into each of
    them: a client's rows meet once per STRETCH run hours, and the windows are
    cut from them there.  Adds `run_hour`.  `run_cols` tells apart versions of
    the history that share a plan.  A client has a few rows an hour, so what
    meets in one group stays small however long the history is.
    """
    lo, hi = (int(as_utc(t).timestamp()) // 3600 for t in (first, last))
    seconds = F.unix_seconds("received_hour")
    rows = trailing_window(history, last, (hi - lo) + hours).withColumns({
        "_tc": F.lit("") if per_mac else exact_number_text("total_clients"),
        # First and last run hour whose window holds the row.
        "_a": F.greatest(F.ceil(seconds / 3600), F.lit(lo)),
        "_b": F.least(F.floor(seconds / 3600) + hours, F.lit(hi)),
    })
    stretches = F.sequence(F.floor(F.col("_a") / STRETCH), F.floor(F.col("_b") / STRETCH))
    group = [*run_cols, *PROFILE_KEYS[:-1], "_tc", "_stretch"]
    maxima = ["total_clients", "channel_width", "tag", "client_type"]
    labels = {f"raw_{c}": c for c in LABELS}
    sources = [*MEDIANS.values(), *SUMS.values(), *maxima, *LABELS]
    rows = rows.where("_a <= _b").withColumn("_stretch", F.explode(stretches)).withColumn("_kh", F.xxhash64(*group))
    met = rows.groupBy("_kh", *group).agg(F.collect_list(F.struct("_a", "_b", F.unix_micros("received_hour").alias("_time"), *sources)).alias("_rows"))
    met = met.select(*run_cols, *PROFILE_KEYS[:-1], (F.col("_stretch") * STRETCH).alias("_start"), "_rows")

    types = {f.name: f.dataType for f in rows.schema} | {"run": T.LongType(), "rows": T.LongType()}
    given = {c: c for c in [*run_cols, *PROFILE_KEYS[:-1], "run", *maxima, "rows"]} | MEDIANS | SUMS | labels
    columns, length = list(given), STRETCH
    cut = met.mapInArrow(lambda batches: windows.summaries(batches, columns, length, MEDIANS, SUMS, maxima, labels),
                         T.StructType([T.StructField(name, types[source]) for name, source in given.items()]))
    return cut.withColumn("run_hour", F.timestamp_seconds(F.col("run") * 3600)).select(
        *run_cols, "run_hour", *PROFILE_KEYS, *MEDIANS, *SUMS, *maxima[1:], "rows", *labels,
    ).withColumn("med_snr", F.col("med_snr").cast("int"))


def profile_columns() -> list[str]:
    return [
        *PROFILE_KEYS,
        *MEDIANS.keys(),
        "sum_usage",
        "sum_retransmissions",
        "sum_reboot",
        "channel_width",
        "tag",
        "client_type",
        "rows",
    ]


def device_class(med_maxrx: Column) -> Column:
    """Class of a device from its typical receive rate."""
    return (
        F.when(med_maxrx.isNull(), F.lit("unknown"))
        .when(med_maxrx <= TIER_LOW_MAX, F.lit("Type 1 Device"))
        .when(med_maxrx <= TIER_MIDDLE_MAX, F.lit("Type 11 Device"))
        .otherwise(F.lit("Type 111 Device"))
    )


def _unknown_if_blank(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def clean_labels(cfg: ScoreConfig = DEFAULT_SCORE) -> list[Column]:
    """Labels as the score table reports them.

    Model and brand that are NULL or empty become 'unknown'.  By default the
    device type test is inverted (a known type becomes 'unknown', a missing
    one stays) and a known streaming flag becomes 'unknown', as the scoring
    job has always written them; the switch cleans them like the brand.
    """
    dtype, streaming = F.col("raw_deviceType"), F.col("raw_streamingDevice").cast("string")
    if cfg.clean_labels_like_brand:
        dtype_out, streaming_out = _unknown_if_blank(dtype), _unknown_if_blank(streaming)
    else:
        dtype_out = F.when(dtype.isNull() | (dtype == ""), dtype).otherwise(F.lit("unknown"))
        streaming_out = F.when(streaming.isNotNull(), F.lit("unknown")).cast("string")
    return [
        dtype_out.alias("deviceType"),
        _unknown_if_blank(F.col("raw_deviceModel")).alias("deviceModel"),
        streaming_out.alias("streamingDevice"),
        _unknown_if_blank(F.col("raw_brand")).alias("brand"),
    ]
