"""Multiset comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        # Other engines hand dates over as midnight timestamps.
        return dt.datetime.combine(v, dt.time()).isoformat()
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns, digits: int) -> Counter:
    out = Counter()
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out[tuple(None if v is pd.NaT or v is pd.NA else _norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(sdf) -> pd.DataFrame:
    """Collect a Spark DataFrame as Python values (NULL stays None)."""
    rows = sdf.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=sdf.columns, dtype=object)


def assert_same_rows(spark_df, other: pd.DataFrame, columns=None, digits: int = 6, show: int = 5):
    """Both sides hold the same rows, each as often, floats to `digits` places.

    `other` holds Python values (NULL as None, so NaN stays distinct from NULL).
    """
    left = spark_rows(spark_df)
    columns = list(columns or left.columns)
    a, b = rows_of(left, columns, digits), rows_of(other, columns, digits)
    if a != b:
        only_a = list((a - b).items())[:show]
        only_b = list((b - a).items())[:show]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in the other;"
            f"\nSpark only: {only_a}\nOther only: {only_b}\ncolumns: {columns}"
        )


def assert_close_by_key(spark_df, other: pd.DataFrame, keys, value: str, tolerance: float):
    """Same keys on both sides, and per key the value differs by at most `tolerance`.

    `other` holds Python values, NULL as None.
    """
    left = spark_rows(spark_df)
    a = {tuple(_norm(v, 9) for v in r[:-1]): r[-1] for r in left[[*keys, value]].itertuples(index=False, name=None)}
    b = {tuple(_norm(v, 9) for v in r[:-1]): r[-1] for r in other[[*keys, value]].itertuples(index=False, name=None)}
    assert len(a) == len(left) and len(b) == len(other), "keys repeat"
    assert a.keys() == b.keys(), f"keys differ: {list(a.keys() - b.keys())[:3]} / {list(b.keys() - a.keys())[:3]}"
    bad = [(k, a[k], b[k]) for k in a
           if (a[k] is None) != (b[k] is None) or (a[k] is not None and abs(a[k] - b[k]) > tolerance)]
    assert not bad, f"{len(bad)} values differ: {bad[:5]}"
