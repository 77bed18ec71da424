"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

Spark's ``date_trunc`` and ``unix_seconds`` convert through the session time zone, which shifts
timestamps that fall in a DST gap. Period indexes avoid this, and reduce finding the previous hour
or enumerating a range of hours to integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, timestamp_seconds, unix_micros

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Reporting interval of the streaming jobs, in seconds.
INTERVAL = 2

_CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_to_interval(seconds: int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp or compared with a timestamp difference."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``."""
    return floor(
        whole_seconds_between(expr(_CALENDAR_START), timestamp) / period_seconds
    )


def period_start(period: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of a period indexed by ``period_index``."""
    return expr(_CALENDAR_START) + seconds_to_interval(period_seconds) * _to_column(
        period
    )


def floor_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length period."""
    return period_start(period_index(timestamp, period_seconds), period_seconds)


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(timestamp).cast("date")


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that supports watermarks."""
    return timestamp_seconds(exact_seconds_between(expr(_UNIX_EPOCH), timestamp))


def to_wall_clock(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_UNIX_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)
