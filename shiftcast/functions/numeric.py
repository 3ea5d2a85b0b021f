"""Numeric expressions.

Two rounding modes occur in the planning rules: half to even for forecast curves and half
towards +infinity for dashboard figures. ``bround`` is the former; ``floor(x + 0.5)`` the latter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No exponent, no separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def half_even(col: Column, scale: int = 0) -> Column:
    """Round half to even (2.5 -> 2)."""
    return F.bround(col, scale)


def half_up(col: Column) -> Column:
    """Round half towards +infinity to a whole number (-2.5 -> -2, 2.5 -> 3)."""
    return F.floor(col + F.lit(0.5)).cast("double")


def round_half_up(col: Column, scale: int) -> Column:
    """Round half towards +infinity to ``scale`` decimals."""
    factor = float(10**scale)
    return F.floor(col * F.lit(factor) + F.lit(0.5)) / F.lit(factor)


def round6(col: Column) -> Column:
    """Round to 6 decimals so that a following ceil ignores float noise in the last bits."""
    return F.round(col, 6)


def safe_ratio(num: Column, den: Column, default: float | Column) -> Column:
    """``num / den``, or ``default`` when the divisor is null or 0."""
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(den.isNull() | (den == 0), fallback).otherwise(F.try_divide(num, den))


def clamp(col: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def plain_number(text: Column) -> Column:
    """Trimmed text parsed as a plain decimal number, else null ('NaN', '1,234', '' give null)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))
