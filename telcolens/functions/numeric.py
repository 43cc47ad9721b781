"""Numeric expressions: half-even rounding and ANSI-safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, scale: int) -> Column:
    """Banker's rounding of a double, as Python's round and pandas do."""
    return F.bround(c.cast("double"), scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; 0 when the denominator is 0."""
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(0.0))


def finite_or_null(c: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)
