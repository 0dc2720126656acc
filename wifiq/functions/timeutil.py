"""Time bounds that do not depend on the session time zone.

All telemetry times are UTC instants.  Literals are built from epoch seconds
and dates from the instant's epoch day, so a session in another zone computes
the same hours, dates and pushed-down scan bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, a date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def run_instant(run_date: dt.date | str, hour: int) -> dt.datetime:
    """The run instant T: run_date at hour:00 UTC."""
    d = as_date(run_date)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=UTC)


def hour_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    return F.timestamp_seconds(F.lit(int(as_utc(value).timestamp())))


def instants(df: DataFrame, column: str) -> list[dt.datetime]:
    """Distinct non-NULL values of a timestamp column as aware UTC datetimes, in order.

    They travel as epoch seconds: collected timestamps would be naive times in
    the zone of the driver's machine.
    """
    rows = df.where(F.col(column).isNotNull()).select(F.unix_seconds(column).alias("s")).distinct().orderBy("s").collect()
    return [dt.datetime.fromtimestamp(r["s"], UTC) for r in rows]


def instant_range(df: DataFrame, column: str) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest value of a timestamp column; None without any."""
    seconds = F.unix_seconds(column)
    lo, hi = df.agg(F.min(seconds), F.max(seconds)).first()
    return None if lo is None else (dt.datetime.fromtimestamp(lo, UTC), dt.datetime.fromtimestamp(hi, UTC))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
