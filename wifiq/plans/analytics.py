"""Fleet analytics over raw gateway reports and the client-hour history.

Each result has a function over DataFrames (`*_of`) that does the work, and a
function of (spark, tables folder) that reads the inputs.  Everything is
grouping, windows and joins: partial aggregation runs before each shuffle, so
a gateway that sends a tenth of all reports costs one pre-aggregated row per
task instead of a hot partition, and windows are only partitioned by keys
whose groups are bounded (a client at a gateway, a gateway's hours).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.functions.numeric import lower_median
from wifiq.functions.text import INTEGER_PATTERN, finite_decimal, gateway_model, norm_mac, whole_number
from wifiq.functions.timeutil import as_utc, hour_literal, utc_date
from wifiq.operators import telemetry as tm
from wifiq.operators.profiles import trailing_window
from wifiq.schemas import BAND_LISTS, CLIENT_COUNTS, UTILIZATION
from wifiq.sources import tables as tb

# The 72-hour span of the main telemetry feed, first and last hour included.
SPAN_START = dt.datetime(2026, 5, 4, 0, tzinfo=dt.timezone.utc)
SPAN_HOURS = 72
# Default run hour of the trailing-window analyses.
DEFAULT_T = dt.datetime(2026, 5, 2, 0, tzinfo=dt.timezone.utc)

WEAK_RSSI = -75.0
BUSY_UTILIZATION = 80.0
BUSY_HOURS_MIN = 3
HOT_CHIP_TEMP = 100
WORST_GATEWAYS = 50
WORST_MIN_HOURS = 24


def _gw() -> Column:
    return tm.dev("deviceSourceId")


def _model() -> Column:
    return gateway_model(tm.dev("firmwareVersion"))


def _connected(history: DataFrame) -> DataFrame:
    return history.where(F.col("client_type") == "connected_client")


def without_rerun_copies(history: DataFrame) -> DataFrame:
    """Each distinct history row once.  The shuffle hashes whole rows, so no key is hot."""
    return history.distinct()


def listed_macs(lists: dict[str, str]) -> Column:
    """Entries of the named comma lists as (tag, mac) structs, NULL and '' dropped."""
    def tagged(tag: str, src: str) -> Column:
        entries = F.coalesce(F.split(tm.attr(src), ","), F.array().cast("array<string>"))
        return F.transform(entries, lambda m: F.struct(F.lit(tag).alias("tag"), m.alias("mac")))

    parts = [tagged(tag, src) for tag, src in lists.items()]
    return F.filter(F.concat(*parts), lambda e: e["mac"].isNotNull() & (e["mac"] != ""))


CLIENT_MAC_LISTS = {b: BAND_LISTS[b]["clientMac"] for b in BAND_LISTS}


def _eq_null_safe(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


# ---- raw reports ------------------------------------------------------------

def reporting_gaps_of(reports: DataFrame, start: dt.datetime = SPAN_START, hours: int = SPAN_HOURS) -> DataFrame:
    """Completeness of each gateway's hourly reports over a span of hours.

    Per gateway the set of reported hour offsets is bounded by the span, so it
    is gathered as a sorted array and the gaps are read off it.
    """
    start = as_utc(start)
    lo, hi = hour_literal(start), hour_literal(start + dt.timedelta(hours=hours - 1))
    rows = reports.where(_gw().isNotNull() & (F.col("received_hour") >= lo) & (F.col("received_hour") <= hi))
    offset = ((F.unix_seconds("received_hour") - F.lit(int(start.timestamp()))) / 3600).cast("int")
    per_gw = rows.groupBy(_gw().alias("deviceSourceId")).agg(
        F.array_sort(F.collect_set(offset)).alias("h"),
        F.min("received_hour").alias("first_hour"),
        F.max("received_hour").alias("last_hour"),
    )
    n = F.size("h")
    inner = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: F.when(i < n, F.col("h")[i] - F.col("h")[i - 1] - 1).otherwise(F.lit(0)))
    longest = F.greatest(F.col("h")[0], F.lit(hours - 1) - F.col("h")[n - 1], F.array_max(inner))
    return per_gw.select(
        "deviceSourceId",
        n.cast("bigint").alias("hours_reported"),
        (F.lit(hours) - n).cast("bigint").alias("missing_hours"),
        longest.cast("bigint").alias("longest_gap"),
        "first_hour",
        "last_hour",
    )


def firmware_rollout_hourly_of(reports: DataFrame) -> DataFrame:
    return reports.groupBy("received_hour", tm.dev("firmwareVersion").alias("firmwareVersion")).agg(
        F.count_distinct(_gw()).alias("gateways"),
        F.count(F.lit(1)).alias("reports"),
    )


def firmware_change_gateways_of(reports: DataFrame) -> DataFrame:
    """Per gateway and firmware text, when it was seen, for gateways with two or more versions."""
    per_version = (
        reports.where(_gw().isNotNull() & tm.dev("firmwareVersion").isNotNull())
        .groupBy(_gw().alias("deviceSourceId"), tm.dev("firmwareVersion").alias("firmwareVersion"))
        .agg(
            F.min("received_hour").alias("first_hour"),
            F.max("received_hour").alias("last_hour"),
            F.count(F.lit(1)).alias("reports"),
        )
    )
    versions = F.count(F.lit(1)).over(Window.partitionBy("deviceSourceId"))
    return per_version.withColumn("_n", versions).where(F.col("_n") >= 2).select(
        "deviceSourceId", "firmwareVersion", "first_hour", "last_hour", "reports",
        gateway_model("firmwareVersion").alias("GW_MODEL"),
    )


def reboot_reason_summary_of(reports: DataFrame) -> DataFrame:
    reason = tm.attr("rdkb_rebootreason_split")
    gw = _gw()
    return reports.where(reason.isNotNull()).groupBy(
        F.lower(F.trim(reason)).alias("reason"), _model().alias("GW_MODEL")
    ).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(gw).alias("gateways"),
        F.count_distinct(F.when(gw.isNotNull(), F.struct(gw.alias("g"), F.col("received_hour")))).alias("gateway_hours"),
    )


def error_code_hourly_of(reports: DataFrame) -> DataFrame:
    events = reports.select("received_hour", _gw().alias("deviceSourceId"), F.inline("RDKBEVENTS"))
    return events.groupBy("received_hour", "eventCode").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("eventCount").alias("total_count"),
        F.count_distinct("deviceSourceId").alias("gateways"),
    )


def gateway_uptime_resets_of(reports: DataFrame) -> DataFrame:
    """Hours whose uptime reading is below the gateway's previous reading.

    The window runs over one gateway's hours, which are bounded by the span
    of the data, not by the number of reports or clients.
    """
    hourly = reports.where(_gw().isNotNull()).groupBy(_gw().alias("deviceSourceId"), "received_hour").agg(
        F.max(whole_number(tm.attr("UPTIME_split"))).alias("uptime"),
        F.max(tm.attr("rdkb_rebootreason_split").isNotNull()).alias("reported_reboot"),
    ).where(F.col("uptime").isNotNull())
    w = Window.partitionBy("deviceSourceId").orderBy("received_hour")
    with_prev = hourly.select(
        "*",
        F.lag("received_hour").over(w).alias("previous_hour"),
        F.lag("uptime").over(w).alias("previous_uptime"),
    )
    return with_prev.where(F.col("uptime") < F.col("previous_uptime")).select(
        "deviceSourceId", "received_hour", "uptime", "previous_hour", "previous_uptime", "reported_reboot"
    )


def client_first_seen_of(reports: DataFrame) -> DataFrame:
    entries = reports.where(_gw().isNotNull()).select(
        _gw().alias("deviceSourceId"), "received_hour", F.inline(listed_macs(CLIENT_MAC_LISTS))
    )
    return entries.groupBy("deviceSourceId", F.col("mac").alias("clientMac")).agg(
        F.min("received_hour").alias("first_hour"),
        F.max("received_hour").alias("last_hour"),
        F.count_distinct("received_hour").alias("hours"),
        F.count_distinct("tag").alias("bands"),
    )


def _utilization_values(reports: DataFrame) -> DataFrame:
    per_band = F.array(*[
        F.struct(F.lit(b).alias("tag"), finite_decimal(tm.attr(src)).alias("util"))
        for b, src in UTILIZATION.items()
    ])
    return reports.select(
        _gw().alias("deviceSourceId"), _model().alias("GW_MODEL"), "received_hour", F.inline(per_band)
    ).where(F.col("util").isNotNull())


def channel_utilization_hourly_of(reports: DataFrame) -> DataFrame:
    u = F.col("util")
    return _utilization_values(reports).groupBy("GW_MODEL", "tag", "received_hour").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(u).alias("mean_util"),
        F.max(u).alias("max_util"),
        F.count(F.when(u >= BUSY_UTILIZATION, 1)).alias("busy_reports"),
    )


def busy_channel_gateways_of(reports: DataFrame, band: str = "5G") -> DataFrame:
    hourly = (
        reports.where(_gw().isNotNull())
        .groupBy(_gw().alias("deviceSourceId"), "received_hour")
        .agg(F.max(finite_decimal(tm.attr(UTILIZATION[band]))).alias("u"))
    )
    busy = F.col("u") >= BUSY_UTILIZATION
    return hourly.groupBy("deviceSourceId").agg(
        F.count(F.when(busy, 1)).alias("busy_hours"),
        F.max("u").alias("peak"),
        F.min(F.when(busy, F.col("received_hour"))).alias("first_busy_hour"),
    ).where(F.col("busy_hours") >= BUSY_HOURS_MIN)


def client_count_reconciliation_of(reports: DataFrame) -> DataFrame:
    """Gateway-hours whose reported client count per band differs from the listed MACs."""
    def listed(src: str) -> Column:
        entries = F.coalesce(F.split(tm.attr(src), ","), F.array().cast("array<string>"))
        return F.size(F.filter(entries, lambda m: m.isNotNull() & (m != "")))

    def reported(src: str) -> Column:
        t = F.trim(tm.attr(src))
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))

    per_band = F.array(*[
        F.struct(F.lit(b).alias("tag"), reported(CLIENT_COUNTS[b]).alias("reported"),
                 listed(BAND_LISTS[b]["clientMac"]).cast("bigint").alias("listed"))
        for b in BAND_LISTS
    ])
    rows = reports.select(_gw().alias("deviceSourceId"), "received_hour", F.inline(per_band))
    return rows.where(F.col("reported").isNotNull() & (F.col("reported") != F.col("listed"))).groupBy(
        "deviceSourceId", "received_hour", "tag"
    ).agg(
        F.count(F.lit(1)).alias("mismatched_reports"),
        F.max(F.abs(F.col("reported") - F.col("listed"))).alias("max_gap"),
    )


def cmts_health_rollup_of(reports: DataFrame) -> DataFrame:
    errors = F.aggregate(
        F.transform(tm.wifi_errors(), lambda e: F.coalesce(e["eventCount"], F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return reports.groupBy(tm.attr("CMTSMAC_split").alias("CMTSMAC_split"), "received_hour").agg(
        F.count_distinct(_gw()).alias("gateways"),
        F.count(F.when(tm.attr("rdkb_rebootreason_split").isNotNull(), 1)).alias("reboot_reports"),
        F.coalesce(F.sum(errors), F.lit(0)).cast("bigint").alias("wifi_error_count"),
    )


def thermal_hotspots_of(reports: DataFrame) -> DataFrame:
    t = F.trim(tm.attr("thermal_ChipTemp_split"))
    temp = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    rows = reports.where(_gw().isNotNull()).select(_gw().alias("deviceSourceId"), "received_hour", temp.alias("temp"))
    return rows.groupBy("deviceSourceId").agg(
        F.max("temp").alias("max_temp"),
        F.count_distinct(F.when(F.col("temp") >= HOT_CHIP_TEMP, F.col("received_hour"))).alias("hot_hours"),
        F.count("temp").alias("readings"),
    ).where(F.col("max_temp") >= HOT_CHIP_TEMP)


def gateway_model_map_of(reports: DataFrame) -> DataFrame:
    fw = tm.dev("firmwareVersion")
    return reports.groupBy(fw.alias("firmwareVersion")).agg(F.count_distinct(_gw()).alias("gateways")).select(
        "firmwareVersion", gateway_model("firmwareVersion").alias("GW_MODEL"), "gateways"
    )


def band_client_rollup_of(reports: DataFrame) -> DataFrame:
    """Client entries, distinct MACs and mean RSSI per hardware family and band."""
    entries = tm.client_entries(reports)
    return entries.groupBy("GW_MODEL", "tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("clientMac").alias("distinct_clients"),
        F.avg(finite_decimal("rssi")).alias("mean_rssi"),
    )


# ---- client-hour history ------------------------------------------------------

def postal_code_signal_summary_of(history: DataFrame) -> DataFrame:
    rows = _connected(without_rerun_copies(history))
    rssi = F.col("rssi")
    return rows.groupBy("postalCode", "GW_MODEL").agg(
        F.count_distinct("deviceSourceId").alias("gateways"),
        F.count_distinct("clientMac").alias("clients"),
        F.count(F.lit(1)).alias("client_hours"),
        lower_median("rssi").alias("median_rssi"),
        F.try_divide(F.count(F.when(rssi < WEAK_RSSI, 1)).cast("double"),
                     F.count(rssi).cast("double")).alias("weak_share"),
    )


def worst_gateways_by_signal_of(history: DataFrame, top: int = WORST_GATEWAYS) -> DataFrame:
    """The `top` gateways with the weakest median client RSSI (a top-k report)."""
    rows = _connected(without_rerun_copies(history)).where(
        F.col("rssi").isNotNull() & F.col("deviceSourceId").isNotNull()
    )
    per_gw = rows.groupBy("deviceSourceId").agg(
        lower_median("rssi").alias("median_rssi"), F.count(F.lit(1)).alias("client_hours")
    ).where(F.col("client_hours") >= WORST_MIN_HOURS)
    worst = per_gw.orderBy("median_rssi", "deviceSourceId").limit(top)
    rank = F.row_number().over(Window.orderBy("median_rssi", "deviceSourceId"))
    return worst.select(rank.alias("rank"), "deviceSourceId", "median_rssi", "client_hours")


def roaming_clients_of(history: DataFrame) -> DataFrame:
    per_hour = _connected(history).groupBy("deviceSourceId", "clientMac", "received_hour").agg(
        F.array_sort(F.collect_set("tag")).alias("tags")
    )
    per_client = per_hour.groupBy("deviceSourceId", "clientMac").agg(
        F.count(F.when(F.size("tags") >= 2, 1)).alias("roaming_hours"),
        F.size(F.array_distinct(F.flatten(F.collect_set("tags")))).cast("bigint").alias("bands"),
        F.count(F.lit(1)).alias("hours"),
    )
    return per_client.where(F.col("roaming_hours") >= 1)


def clients_on_many_gateways_of(history: DataFrame) -> DataFrame:
    gw = F.col("deviceSourceId")
    return _connected(history).groupBy("clientMac").agg(
        F.count_distinct(gw).alias("gateways"),
        F.min("received_hour").alias("first_hour"),
        F.max("received_hour").alias("last_hour"),
        F.count_distinct(F.struct(gw.alias("g"), F.col("received_hour"))).alias("client_hours"),
    ).where(F.col("gateways") >= 2)


def household_daily_clients_of(history: DataFrame) -> DataFrame:
    """Distinct clients and pods per gateway and day, and the busiest hour's client count."""
    keys = ["accountSourceId", "deviceSourceId", "day"]
    base = history.select(
        "accountSourceId", "deviceSourceId", utc_date("received_hour").alias("day"),
        "received_hour", "clientMac", "client_type",
    ).distinct()
    conn = F.col("client_type") == "connected_client"
    per_day = base.groupBy(*keys).agg(
        F.count_distinct(F.when(conn, F.col("clientMac"))).alias("clients"),
        F.count_distinct(F.when(F.col("client_type") == "pod", F.col("clientMac"))).alias("pods"),
        F.count(F.when(conn, 1)).alias("client_hours"),
    )
    peak = (
        base.where(conn).groupBy(*keys, "received_hour").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys).agg(F.max("n").alias("peak_clients"))
    )
    j = per_day.join(peak, _eq_null_safe(per_day, peak, keys), "left")
    return j.select(*[per_day[k] for k in keys], "clients", "pods", "client_hours",
                    F.coalesce(F.col("peak_clients"), F.lit(0)).cast("bigint").alias("peak_clients"))


def household_usage_concentration_of(history: DataFrame, t: dt.datetime = DEFAULT_T) -> DataFrame:
    rows = _connected(without_rerun_copies(trailing_window(history, t, 24)))
    per_client = rows.groupBy("accountSourceId", "deviceSourceId", "clientMac").agg(
        F.sum("packets_sent").alias("usage")
    )
    u = F.col("usage")
    # Largest usage first, then the smallest MAC; clients without usage last.
    order = F.struct(u.isNull().alias("missing"), (-u).alias("neg_usage"), F.col("clientMac").alias("mac"))
    per_gw = per_client.groupBy("accountSourceId", "deviceSourceId").agg(
        F.sum(u).alias("total_usage"),
        F.min_by(F.col("clientMac"), order).alias("top_client"),
        F.min_by(u, order).alias("_top_usage"),
        F.count(F.lit(1)).alias("clients"),
    ).where(F.col("total_usage") > 0)
    return per_gw.select(
        "accountSourceId", "deviceSourceId", "total_usage", "top_client",
        (F.col("_top_usage") / F.col("total_usage")).alias("top_share"), "clients",
    )


def client_presence_sessions_of(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours per gateway and client (gaps and islands).

    The window is partitioned by (gateway, client), so the busiest gateway's
    thousands of clients spread over many tasks, and the grouping that
    follows reuses the same partitioning.
    """
    hours = history.where(F.col("deviceSourceId").isNotNull()).select(
        "deviceSourceId", "clientMac", "received_hour"
    ).distinct()
    w = Window.partitionBy("deviceSourceId", "clientMac").orderBy("received_hour")
    island = (F.unix_seconds("received_hour") / 3600).cast("bigint") - F.row_number().over(w)
    return hours.withColumn("_island", island).groupBy("deviceSourceId", "clientMac", "_island").agg(
        F.min("received_hour").alias("session_start"),
        F.max("received_hour").alias("session_end"),
        F.count(F.lit(1)).alias("hours"),
    ).drop("_island")


def pod_households_summary_of(history: DataFrame) -> DataFrame:
    pods = without_rerun_copies(history.where(F.col("client_type") == "pod"))
    return pods.groupBy("accountSourceId", "deviceSourceId").agg(
        F.count_distinct("clientMac").alias("pods"),
        F.count_distinct(F.struct("clientMac", "received_hour")).alias("pod_hours"),
        lower_median("rssi").alias("median_pod_rssi"),
        F.min("rssi").alias("weakest_pod_rssi"),
    )


def streaming_device_usage_of(history: DataFrame) -> DataFrame:
    rows = _connected(without_rerun_copies(history))
    return rows.groupBy("streamingDevice").agg(
        F.count_distinct("clientMac").alias("clients"),
        F.count(F.lit(1)).alias("client_hours"),
        F.sum("packets_sent").alias("usage"),
        lower_median("rssi").alias("median_rssi"),
    )


def tier_vs_signal_of(history: DataFrame, tiers: DataFrame) -> DataFrame:
    """Signal and link rate of connected clients per provisioned service tier.

    The daily tier table grows with the fleet, so it is joined without a
    broadcast hint; adaptive execution broadcasts it when it is small and
    splits the busiest gateway's partition when the join is skewed.
    """
    daily = tiers.groupBy(norm_mac("CM_MAC_ADDR").alias("_key"), F.col("event_date").alias("_day")).agg(
        F.max("TIER").alias("tier")
    )
    rows = _connected(without_rerun_copies(history)).select(
        "deviceSourceId", "rssi", "tx", utc_date("received_hour").alias("day")
    )
    j = rows.join(daily, (rows["deviceSourceId"] == daily["_key"]) & (rows["day"] == daily["_day"]), "left")
    return j.groupBy("tier").agg(
        F.count_distinct("deviceSourceId").alias("gateways"),
        F.count(F.lit(1)).alias("client_hours"),
        lower_median("rssi").alias("median_rssi"),
        lower_median("tx").alias("median_tx"),
    )


STEERING_RSSI = -55.0
STEERING_MIN_HOURS = 3


def band_steering_candidates_of(history: DataFrame) -> DataFrame:
    """Dual-band clients that sit on 2.4 GHz with a strong signal.

    Per (gateway, client) over distinct history rows of connected clients:
    hours on 2G, hours on 5G or 6G, and the lower median of the 2G RSSI.
    A candidate has at least three 2G hours, a 2G median of -55 dBm or
    stronger, and at least one hour on a faster band, so it can use one.
    """
    rows = _connected(without_rerun_copies(history)).where(F.col("deviceSourceId").isNotNull())
    on_2g = F.col("tag") == "2G"
    per_client = rows.withColumn("rssi_2g", F.when(on_2g, F.col("rssi"))).groupBy(
        "deviceSourceId", "clientMac"
    ).agg(
        F.count_distinct(F.when(on_2g, F.col("received_hour"))).alias("hours_2g"),
        F.count_distinct(F.when(~on_2g, F.col("received_hour"))).alias("hours_fast"),
        lower_median("rssi_2g").alias("median_rssi_2g"),
    )
    return per_client.where(
        (F.col("hours_2g") >= STEERING_MIN_HOURS)
        & (F.col("median_rssi_2g") >= STEERING_RSSI)
        & (F.col("hours_fast") >= 1)
    )


# ---- (spark, tables folder) ---------------------------------------------------

def _reports(spark: SparkSession, root: str) -> DataFrame:
    return tb.gateway_reports(spark, root)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return tb.client_hour_history(spark, root)


def reporting_gaps(spark, root):
    """Per gateway: reported hours, missing hours and the longest silence in the main span."""
    return reporting_gaps_of(_reports(spark, root))


def firmware_rollout_hourly(spark, root):
    """Per hour and firmware text: gateways running it and reports sent."""
    return firmware_rollout_hourly_of(_reports(spark, root))


def firmware_change_gateways(spark, root):
    """Gateways with more than one firmware version, each version's first and last hour."""
    return firmware_change_gateways_of(_reports(spark, root))


def reboot_reason_summary(spark, root):
    """Reboot reports, gateways and gateway-hours per reason and hardware family."""
    return reboot_reason_summary_of(_reports(spark, root))


def error_code_hourly(spark, root):
    """Per hour and event code: events, summed counts and gateways."""
    return error_code_hourly_of(_reports(spark, root))


def gateway_uptime_resets(spark, root):
    """Restarts detected from drops in the uptime counter."""
    return gateway_uptime_resets_of(_reports(spark, root))


def client_first_seen(spark, root):
    """Per gateway and client MAC: first and last hour listed, hours and bands."""
    return client_first_seen_of(_reports(spark, root))


def channel_utilization_hourly(spark, root):
    """Per hardware family, band and hour: channel busy percentages."""
    return channel_utilization_hourly_of(_reports(spark, root))


def busy_channel_gateways(spark, root):
    """Gateways whose 5 GHz channel was busy in three or more hours."""
    return busy_channel_gateways_of(_reports(spark, root))


def client_count_reconciliation(spark, root):
    """Gateway-hours whose reported client counts disagree with the listed clients."""
    return client_count_reconciliation_of(_reports(spark, root))


def cmts_health_rollup(spark, root):
    """Per head-end and hour: gateways, reboot reports and Wi-Fi error counts."""
    return cmts_health_rollup_of(_reports(spark, root))


def thermal_hotspots(spark, root):
    """Gateways whose chip temperature reached 100 degrees."""
    return thermal_hotspots_of(_reports(spark, root))


def gateway_model_map(spark, root):
    """Hardware family and gateway count of each firmware text."""
    return gateway_model_map_of(_reports(spark, root))


def band_client_rollup(spark, root):
    """Client entries, distinct clients and mean RSSI per family and band."""
    return band_client_rollup_of(_reports(spark, root))


def postal_code_signal_summary(spark, root):
    """Gateways, clients and signal weakness per postal code and family."""
    return postal_code_signal_summary_of(_history(spark, root))


def worst_gateways_by_signal(spark, root):
    """The 50 gateways with the weakest median client signal."""
    return worst_gateways_by_signal_of(_history(spark, root))


def roaming_clients(spark, root):
    """Clients seen on two bands of one gateway within an hour."""
    return roaming_clients_of(_history(spark, root))


def clients_on_many_gateways(spark, root):
    """Client MACs seen under two or more gateways."""
    return clients_on_many_gateways_of(_history(spark, root))


def household_daily_clients(spark, root):
    """Per gateway and day: clients, pods and the busiest hour."""
    return household_daily_clients_of(_history(spark, root))


def household_usage_concentration(spark, root):
    """Per gateway over the trailing window: the busiest client and its share."""
    return household_usage_concentration_of(_history(spark, root))


def client_presence_sessions(spark, root):
    """Runs of consecutive hours each client spends at each gateway."""
    return client_presence_sessions_of(_history(spark, root))


def pod_households_summary(spark, root):
    """Households with mesh extenders: pod counts and backhaul signal."""
    return pod_households_summary_of(_history(spark, root))


def streaming_device_usage(spark, root):
    """Traffic and signal of streaming devices against the others."""
    return streaming_device_usage_of(_history(spark, root))


def tier_vs_signal(spark, root):
    """Signal and link rates of connected clients per service tier."""
    return tier_vs_signal_of(_history(spark, root), tb.modem_tier_daily(spark, root))


def band_steering_candidates(spark, root):
    """Dual-band clients parked on 2.4 GHz with a strong signal."""
    return band_steering_candidates_of(_history(spark, root))


def household_usage_segments(spark, root):
    """Households clustered into usage segments (k-means on usage, band mix and signal)."""
    from wifiq.plans.segments import household_segments

    return household_segments(_history(spark, root))
