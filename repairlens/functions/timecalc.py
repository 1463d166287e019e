"""Durations, months and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours as a double, unrounded."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days between the dates of two times."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or time, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def round2(c: Column | str) -> Column:
    """Round to two decimals, half away from zero, as a double."""
    return F.round(_col(c), 2).cast("double")


def round2_even(c: Column | str) -> Column:
    """Round a double to two decimals, half to even on its binary value.

    This is NumPy's rounding, used where cleaned exports must agree with
    spreadsheets produced by pandas.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def hours_decimal(micros: Column | str) -> Column:
    """Exact hours as a decimal from a microsecond count (for exact means and sums)."""
    return _col(micros).cast("decimal(38,0)") / F.lit(MICROS_PER_HOUR).cast("decimal(38,0)")
