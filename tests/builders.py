"""Small hand-made input rows for tests.

Every value built here is made up for the tests: gateways, MACs, accounts
and firmware strings only follow the shapes of the real feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wifiq.schemas import BAND_LISTS, GATEWAY_REPORTS, RAW_ATTRIBUTES

UTC = dt.timezone.utc


def hour(day: int, h: int) -> dt.datetime:
    return dt.datetime(2026, 5, day, h, tzinfo=UTC)


def report(account, gateway, at: dt.datetime, firmware="CGM4140XX_9.9", events=None, **attrs):
    """One gateway report; attributes not given are NULL."""
    unknown = set(attrs) - set(RAW_ATTRIBUTES)
    assert not unknown, unknown
    device = (account, gateway, firmware, "Maker", "Model-1", "12345")
    raw = tuple(attrs.get(a) for a in RAW_ATTRIBUTES)
    return (device, raw, events, at)


def reports_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, GATEWAY_REPORTS)


def band_lists(band: str, macs: str, value: str = "1") -> dict:
    """All twelve lists of a band with the same number of entries as `macs`."""
    n = len(macs.split(","))
    out = {}
    for metric, src in BAND_LISTS[band].items():
        out[src] = macs if metric == "clientMac" else ",".join([value] * n)
    return out
