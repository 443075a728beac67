"""Numeric clean-up and transforms on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POS_INF = float("inf")
_NEG_INF = float("-inf")
# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nonfinite_to_null(c: Column, sentinels: tuple = ()) -> Column:
    """NaN, +/- infinity and any sentinel value become null."""
    bad = F.isnan(c) | c.isin(_POS_INF, _NEG_INF)
    if sentinels:
        bad = bad | c.isin(*sentinels)
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def parse_decimal(text: Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def log_transform(c: Column, inverse: bool = False) -> Column:
    """``ln(1 + x)`` against skew, or its inverse ``exp(x) - 1``.

    The forward direction gives null for ``x <= -1`` (outside the domain).
    """
    if inverse:
        return F.expm1(c)
    return F.when(c > -1, F.log1p(c))


def shift_units(c: Column, offset: float) -> Column:
    """Add a fixed offset (Kelvin to Celsius, a source's calibration bias)."""
    return c + F.lit(offset)


def sum_columns(cols: list[Column], plus: float | int = 0) -> Column:
    """Row-wise sum of columns plus a constant; a null anywhere gives null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total + F.lit(plus) if plus else total
