"""What happened to a gateway, and what firmware changes did to the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiq.functions.text import row_digest
from wifiq.operators import telemetry as tm
from wifiq.operators.devices import tier_lookup
from wifiq.sources import tables as tb
from wifiq.sources.workdir import materialize
from wifiq.streaming.queries import ERROR_ALERT_TOTAL, error_totals_stream

#: Hours on either side of a firmware change that are compared.
COMPARED_HOURS = 24


def gateway_hours(reports: DataFrame) -> DataFrame:
    """One row per gateway and hour: largest firmware and reboot reason, and Wi-Fi errors; identical reports count once."""
    counts = F.transform(tm.wifi_errors(), lambda e: F.coalesce(e["eventCount"], F.lit(0).cast("bigint")))
    errors = F.coalesce(F.aggregate(counts, F.lit(0).cast("bigint"), lambda x, y: x + y), F.lit(0))
    rows = reports.where(tm.dev("deviceSourceId").isNotNull()).select(
        tm.dev("deviceSourceId").alias("deviceSourceId"), "received_hour", row_digest("device", "RAWATTRIBUTES", "RDKBEVENTS").alias("_digest"),
        tm.dev("firmwareVersion").alias("firmware"), tm.attr("rdkb_rebootreason_split").alias("reason"), errors.alias("errors"))
    once = rows.groupBy("deviceSourceId", "received_hour", "_digest").agg(*[F.max(c).alias(c) for c in ("firmware", "reason", "errors")])
    return once.groupBy("deviceSourceId", "received_hour").agg(
        F.max("firmware").alias("firmware"), F.max("reason").alias("reason"), F.sum("errors").alias("errors"))


def with_previous_firmware(hours: DataFrame) -> DataFrame:
    """Add `previous`, the gateway's firmware in the latest earlier hour that tells one."""
    earlier = Window.partitionBy("deviceSourceId").orderBy("received_hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.withColumn("previous", F.last("firmware", ignorenulls=True).over(earlier))


def firmware_upgrade_impact_of(reports: DataFrame, hours: int = COMPARED_HOURS) -> DataFrame:
    """Reports, reboots and errors of the day before and the day after each change, summed per pair of versions.

    The windows run over one gateway's hours, one row each, which the span of
    the data bounds.
    """
    number = F.floor(F.unix_seconds("received_hour") / 3600)
    by_hour = Window.partitionBy("deviceSourceId").orderBy(number)
    rows = with_previous_firmware(gateway_hours(reports))
    counted = {"hours": F.lit(1), "reboot_hours": F.col("reason").isNotNull().cast("int"), "errors": F.col("errors")}
    sides = {"before": by_hour.rangeBetween(-hours, -1), "after": by_hour.rangeBetween(1, hours)}
    sums = {f"{name}_{side}": F.coalesce(F.sum(value).over(frame), F.lit(0)) for name, value in counted.items() for side, frame in sides.items()}
    changes = rows.withColumns(sums).where("firmware <> previous")
    return changes.groupBy(F.col("previous").alias("from_firmware"), F.col("firmware").alias("to_firmware")).agg(
        F.count_distinct("deviceSourceId").alias("gateways"), *[F.sum(c).alias(c) for c in sums])


def firmware_upgrade_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per firmware change, reboots and Wi-Fi errors in the day before and the day after it."""
    return firmware_upgrade_impact_of(tb.gateway_reports(spark, root))


def gateway_incident_timeline_of(reports: DataFrame, tiers: DataFrame) -> DataFrame:
    """Reboots, firmware changes, error bursts and tier changes of each gateway in one numbered order."""
    hours = with_previous_firmware(gateway_hours(reports))
    kinds = F.inline(F.filter(F.array(
        F.struct(F.lit("reboot").alias("kind"), F.col("reason").alias("detail")),
        F.struct(F.lit("firmware").alias("kind"), F.when(F.col("firmware") != F.col("previous"), F.col("firmware")).alias("detail")),
    ), lambda x: x["detail"].isNotNull()))
    own = hours.select("deviceSourceId", F.col("received_hour").alias("happened_at"), kinds)
    bursts = error_totals_stream(reports).where(F.col("total") >= ERROR_ALERT_TOTAL).select(
        "deviceSourceId", F.col("received_hour").alias("happened_at"), F.lit("errors").alias("kind"), F.col("total").cast("string").alias("detail"))
    by_date = Window.partitionBy("deviceSourceId").orderBy("event_date")
    days = tier_lookup(tiers, trim=True).where("tier is not null").withColumn("_before", F.lag("tier").over(by_date))
    changed = days.where("tier <> _before").select(
        "deviceSourceId", F.timestamp_seconds(F.unix_date("event_date").cast("bigint") * 86400).alias("happened_at"), F.lit("tier").alias("kind"), F.col("tier").alias("detail"))
    number = F.row_number().over(Window.partitionBy("deviceSourceId").orderBy("happened_at", "kind")).cast("bigint")
    return own.unionByName(bursts).unionByName(changed).withColumn("incident_no", number)


def gateway_incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One ordered timeline per gateway, for support calls."""
    return gateway_incident_timeline_of(tb.gateway_reports(spark, root), tb.modem_tier_daily(spark, root))


def reboot_common_factors_of(reports: DataFrame, least_gateways: int = 2) -> DataFrame:
    """Reboot rates of all gateway-hours that share a firmware, head-end, postal code, model or any set of these.

    Hours are added up per gateway and its attributes before they are counted
    for each of the fifteen sets, so a large group costs no more than its
    gateways.  `lift` compares a group's rate with that of all hours.
    """
    sources = {
        "firmware": tm.dev("firmwareVersion"), "cmts": tm.attr("CMTSMAC_split"), "postal_code": tm.dev("postalCode"), "model": tm.dev("model"),
    }
    names = list(sources)
    hours = reports.where(tm.dev("deviceSourceId").isNotNull()).groupBy(tm.dev("deviceSourceId").alias("gateway"), "received_hour").agg(
        *[F.max(c).alias(name) for name, c in sources.items()], F.max(tm.attr("rdkb_rebootreason_split").isNotNull()).alias("rebooted"))
    sums = F.sum("hours").alias("hours"), F.sum("reboot_hours").alias("reboot_hours")
    gateways = materialize(hours.groupBy("gateway", *names).agg(F.count(F.lit(1)).alias("hours"), F.count_if("rebooted").alias("reboot_hours")), "gateway-reboots")
    total = gateways.agg(*sums).first()
    sets = [[n for i, n in enumerate(names) if mask >> i & 1] for mask in range(1, 1 << len(names))]
    # A set with a NULL in it gives no struct.
    structs = [
        F.when(sum((F.col(n).isNull().cast("int") for n in chosen), F.lit(0)) == 0,
               F.struct(*[(F.col(n) if n in chosen else F.lit(None).cast("string")).alias(n) for n in names])) for chosen in sets]
    shared = gateways.select("gateway", "hours", "reboot_hours", F.explode(F.array_compact(F.array(*structs))).alias("_set"))
    per_gateway = shared.groupBy("_set", "gateway").agg(*sums)
    found = per_gateway.groupBy("_set").agg(
        F.count(F.lit(1)).alias("gateways"), F.count_if(F.col("reboot_hours") > 0).alias("rebooted_gateways"), *sums
    ).where(F.col("gateways") >= least_gateways)
    rate = (total["reboot_hours"] or 0) / (total["hours"] or 1)
    lift = F.col("reboot_hours") / F.col("hours") / F.lit(rate) if rate else F.lit(None).cast("double")
    return found.select("_set.*", "gateways", "rebooted_gateways", "hours", "reboot_hours", lift.alias("lift"))


def reboot_common_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which firmware, head-end, postal code, model or combination of them reboots more than the fleet."""
    return reboot_common_factors_of(tb.gateway_reports(spark, root))
