"""Parsing of the gateway's text fields.

Gateways send every metric as text, often comma-packed.  These helpers read
them the same way under ANSI and non-ANSI sessions: nothing here can raise on
bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wifiq.config import FIRMWARE_FAMILIES, UNKNOWN_FAMILY

# A finite decimal number after trimming: optional sign, digits, optional
# fraction.  'NaN', 'n/a', '-', 'null' and blanks are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Trimmed text as a double; 'NaN' gives NaN, anything non-numeric NULL."""
    return _try_double(_col(c))


def _try_double(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def to_int(c: Column | str) -> Column:
    """Trimmed text as an integer, truncating decimals ('25.7' gives 25).

    NaN, infinities and values outside the int range give NULL.
    """
    d = _try_double(_col(c))
    ok = ~F.isnan(d) & (F.abs(d) < F.lit(2147483648.0))
    return F.when(ok, d.cast("int"))


def finite_decimal(c: Column | str) -> Column:
    """The trimmed text as a double when it is a finite decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """The trimmed text as a bigint when it is a whole number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def entry_count(c: Column | str) -> Column:
    """Number of comma-separated entries; NULL counts 0 and '' counts 1."""
    return F.coalesce(F.array_size(F.split(_col(c), ",")), F.lit(0))


def is_blank_mac(c: Column | str) -> Column:
    """True for a NULL or empty MAC (not trimmed)."""
    c = _col(c)
    return c.isNull() | (c == "")


def norm_mac(c: Column | str) -> Column:
    """Canonical MAC spelling: trimmed, upper-case, '-' replaced by ':'."""
    return F.translate(F.upper(F.trim(_col(c))), "-", ":")


def gateway_model(firmware: Column | str) -> Column:
    """Hardware family from the first six firmware characters, else 'None'."""
    pairs = []
    for prefix, family in FIRMWARE_FAMILIES.items():
        pairs += [F.lit(prefix), F.lit(family)]
    lookup = F.create_map(*pairs)
    return F.coalesce(
        F.try_element_at(lookup, F.substring(_col(firmware), 1, 6)), F.lit(UNKNOWN_FAMILY)
    )


def row_digest(*cols: Column | str) -> Column:
    """SHA-256 of the full content of the given columns, nested fields included.

    Two rows get the same digest exactly when every field is equal (NULL
    matching NULL), barring a SHA-256 collision.  Counting or removing
    repeated rows by digest shuffles 32 bytes per row instead of the row.
    """
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols])), 256)
