"""Time arithmetic on UTC instants, as built-in (codegen'd) column expressions.

Rental lengths are measured in whole seconds: each end is floored to the
second, then the two are subtracted.  Totals are summed as whole seconds and
divided once, so sums of many rentals are exact and do not depend on the
order Spark adds them in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, floored."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts).cast("timestamp"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Floored end minus floored start, in seconds; NULL if either is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Hours between two instants, each floored to the second first.

    Fractional and signed; NULL when either end is NULL.
    """
    return elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Exact hours between two instants, to the microsecond."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Exact days of 24 hours between two instants, to the microsecond."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def plus_days(ts: Column | str, days: Column | str | int) -> Column:
    """``ts`` plus a number of days of 24 hours (no calendar adjustment)."""
    days_col = F.lit(days) if isinstance(days, int) else _col(days)
    return F.timestamp_micros(epoch_micros(ts) + days_col.cast("bigint") * F.lit(MICROS_PER_DAY))


def month_string(ts: Column | str) -> Column:
    """Year and month of an instant in the session zone (UTC), as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in the session zone (UTC)."""
    return F.to_date(_col(ts))


def utc_timestamp(text: str) -> Column:
    """An instant literal from 'yyyy-MM-dd HH:mm:ss' text read in the session zone (UTC)."""
    return F.to_timestamp(F.lit(text))
