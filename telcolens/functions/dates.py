"""Date and time expressions shared by the jobs (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_literal(as_of: str) -> Column:
    """A run's reference time as a TIMESTAMP_NTZ literal, e.g. '2025-01-01 00:00:00'."""
    return F.lit(as_of).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from `start` to `end`, truncated toward zero.

    Differs from datediff, which counts calendar-day boundaries.
    """
    return F.timestamp_diff("DAY", start, end).cast("int")


def month_index(ts: Column) -> Column:
    """Months since year 0: year * 12 + month, for month differences."""
    return F.year(ts) * 12 + F.month(ts)


def year_month(ts: Column) -> Column:
    """'yyyy-MM' text of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def age_in_years(birth: Column, at: Column) -> Column:
    """Integer part of the days from birth to `at` divided by 365.25; 0 without a birth date."""
    days = F.datediff(F.to_date(at), birth)
    return F.coalesce((days / F.lit(365.25)).cast("int"), F.lit(0))
