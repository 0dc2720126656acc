"""Column-level helpers built only from Spark's built-in functions."""

from wifiq.functions.numeric import clamp01, lower_median, r2
from wifiq.functions.text import (
    entry_count,
    finite_decimal,
    gateway_model,
    is_blank_mac,
    norm_mac,
    to_double,
    to_int,
)
from wifiq.functions.timeutil import hour_literal, utc_date

__all__ = [
    "clamp01",
    "entry_count",
    "finite_decimal",
    "gateway_model",
    "hour_literal",
    "is_blank_mac",
    "lower_median",
    "norm_mac",
    "r2",
    "to_double",
    "to_int",
    "utc_date",
]
