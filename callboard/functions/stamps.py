"""Helpers for *stamps*: ``yyyyMMddHHmmss`` timestamp strings, often followed by a meaningless suffix.

A stamp is *parseable* if its first 14 characters are ASCII digits that form a valid timestamp.
Lookback and retention filters do not parse stamps. They compare them lexicographically with a
formatted cutoff, so the predicate can be pushed down to the file scan or use a database index.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.times import (
    timestamp_to_seconds,
    datetime_to_seconds,
    seconds_to_timestamp,
)

STAMP_LENGTH = 14

# Reject year 0 and second 60, which are invalid but which Spark would accept.
_STAMP_PATTERN = "^(?!0000)[0-9]{12}[0-5][0-9]"


def to_stamp(dt: datetime) -> str:
    """Format a ``datetime`` as a stamp without a suffix."""
    return f"{dt.year:04d}{dt:%m%d%H%M%S}"


def from_stamp(stamp: str) -> datetime:
    """Parse a stamp into a ``datetime``, ignoring any suffix."""
    return datetime.strptime(stamp[:STAMP_LENGTH], "%Y%m%d%H%M%S")


def with_parsed_timestamps(df: DataFrame, **stamp_columns: str) -> DataFrame:
    """Parse each stamp column into a new ``TIMESTAMP_NTZ`` column; invalid stamps become null instead of failing.

    Catalyst inlines a projected expression into every filter on its result. Emitting the timestamps
    from a single-row generator prevents this, so each stamp is parsed once however many filters use it.
    """
    numeric_columns = {
        f"_{name}": F.expr(
            f"bigint(if(`{stamp_column}` RLIKE '{_STAMP_PATTERN}', substr(`{stamp_column}`, 1, {STAMP_LENGTH}), NULL))"
        )
        for name, stamp_column in stamp_columns.items()
    }
    timestamps_sql = ", ".join(
        f"{_digits_to_timestamp_sql(column)} AS {name}"
        for name, column in zip(stamp_columns, numeric_columns)
    )
    return df.withColumns(numeric_columns).selectExpr(
        f"* EXCEPT ({', '.join(numeric_columns)})",
        f"inline(array(struct({timestamps_sql})))",
    )


def _digits_to_timestamp_sql(column: str) -> str:
    month_to_second_parts = (
        f"{column} div {100**exponent} % 100" for exponent in reversed(range(5))
    )
    return f"try_make_timestamp_ntz({column} div {100**5}, {', '.join(month_to_second_parts)})"


def format_stamp(timestamp: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as a stamp without a suffix, truncating fractional seconds."""
    return F.substring(
        F.translate(timestamp.cast("string"), "-: ", ""), 1, STAMP_LENGTH
    )


def in_lookback(column: str, as_of: datetime, lookback: timedelta) -> Column:
    """Return whether the stamp sorts after the lookback cutoff.

    At the exact cutoff second, a stamp is included only if it has a suffix. There is no upper bound.
    """
    return F.col(column) > to_stamp(as_of - lookback)


def is_expired(column: str, as_of: datetime, retention: timedelta) -> Column:
    """Return whether the stamp sorts before the retention cutoff. A suffix does not affect the result."""
    return F.col(column) < to_stamp(as_of - retention)


def latest_cutoff_second(stamp_column: str, timestamp_column: str) -> Column:
    """Return the latest lookback cutoff that still includes a parsed stamp, in seconds since the start of year 1."""
    return timestamp_to_seconds(timestamp_column) - (
        F.length(stamp_column) == STAMP_LENGTH
    ).cast("int")


def latest_cutoff_second_from_text(stamp_column: str) -> Column:
    """Compute :func:`latest_cutoff_second` from the raw stamp; -1 if it is null or no cutoff includes it.

    An unparseable stamp still sorts lexicographically among the cutoffs, so binary search finds its position.
    """
    max_seconds = datetime_to_seconds(datetime.max)
    steps_sql = ", ".join(
        f"{1 << bit}L" for bit in reversed(range(max_seconds.bit_length()))
    )

    def advance_lower_bound(lower_bound: Column, step: Column) -> Column:
        candidate = F.least(lower_bound + step, F.lit(max_seconds))
        return F.when(
            format_stamp(seconds_to_timestamp(candidate)) < F.col(stamp_column),
            candidate,
        ).otherwise(lower_bound)

    return F.aggregate(
        F.expr(f"array({steps_sql})"), F.expr("-1L"), advance_lower_bound
    )
