"""Time-zone-independent arithmetic on wall-clock timestamps.

Dispatch records use the local time of a single zone. Most Spark date functions convert through the
session time zone and would shift a timestamp that falls in a DST gap, so these helpers use only
``TIMESTAMP_NTZ`` values and intervals. An *offset in seconds* is measured from the start of year 1.
It is never negative, and multiples of 120 fall on even minutes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def time_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {dt}")
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to a day-time interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _units_since(origin: datetime, timestamp: Column | str, unit: timedelta) -> Column:
    elapsed = _to_column(timestamp) - time_literal(origin)
    return F.call_function(
        "div", elapsed + interval(unit - MICROSECOND), interval(unit)
    )


def saturating_subtract(dt: datetime, duration: timedelta) -> datetime:
    """Return ``dt - duration``, clamped to ``datetime.min``."""
    return max(dt, datetime.min + duration) - duration


def datetime_to_seconds(dt: datetime) -> int:
    """Convert a ``datetime`` to an offset in seconds, truncating fractional seconds."""
    return (dt - datetime.min) // SECOND


def timestamp_to_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to an offset in seconds, rounding up so that deadline comparisons stay exact."""
    return _units_since(datetime.min, timestamp, SECOND)


def timestamp_to_microseconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the start of year 1."""
    return _units_since(datetime.min, timestamp, MICROSECOND)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert an offset in seconds to a ``TIMESTAMP_NTZ``."""
    return time_literal(datetime.min) + interval(SECOND) * seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def floor_to(seconds: Column, step: timedelta) -> Column:
    """Round an offset in seconds down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, step // SECOND)


def ceil_to(seconds: Column, step: timedelta) -> Column:
    """Round an offset in seconds up to a multiple of ``step``."""
    return seconds + F.pmod(-seconds, step // SECOND)


def as_instant(timestamp: Column | str) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks and time windows require instants."""
    return F.timestamp_micros(_units_since(_UNIX_EPOCH, timestamp, MICROSECOND))


def as_wall_clock(instant: Column | str) -> Column:
    """Convert an instant back to a wall-clock timestamp; the inverse of :func:`as_instant`."""
    return time_literal(_UNIX_EPOCH) + interval(MICROSECOND) * F.unix_micros(instant)
