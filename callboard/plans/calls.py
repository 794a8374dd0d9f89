"""Validation and deduplication rules that select one source row per call and one location per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import with_parsed_timestamps
from callboard.functions.text import normalize_address_part, empty_as_null
from callboard.functions.times import seconds_between
from callboard.operators.rows import (
    asc_nulls_last,
    top_n_per_key,
    any_null,
    flag_top_row_per_key,
    drop_null_rows,
)
from callboard.schemas import ADDRESS_COLUMNS, CALL_COLUMNS, CALL_KEY, LOCATION_COLUMNS

ACCEPTED = "accepted"

# Columns that can differ between versions of a call, in sort priority order for deduplication.
CALL_ATTRIBUTES = ("udts", "ag_id", "tycod", "sub_tycod", "xdts", "esz")


def call_reject_reason() -> Column:
    """Return ``null_key`` or ``bad_time`` for an invalid call row, otherwise null. Requires ``created_at``."""
    return F.when(any_null(CALL_KEY), "null_key").when(
        F.isnull("created_at"), "bad_time"
    )


def latest_version_order(attributes: Sequence[str] = CALL_ATTRIBUTES) -> list[Column]:
    """Return the sort order for call versions: latest update first, then the other attributes ascending."""
    return [
        F.desc_nulls_last(name) if name == "udts" else F.asc_nulls_last(name)
        for name in attributes
    ]


def classify_call_versions(agency_event: DataFrame) -> DataFrame:
    """Return each distinct call row with its occurrence count (``copies``) and a ``verdict``.

    The verdict is the row's reject reason, ``superseded`` if another row with its key ranks higher, or ``accepted``.
    """
    versions = flag_top_row_per_key(
        empty_as_null(agency_event, CALL_COLUMNS), CALL_KEY, latest_version_order()
    )
    verdict = (
        call_reject_reason().when(F.col("is_best"), ACCEPTED).otherwise("superseded")
    )
    return with_parsed_timestamps(versions, created_at="ad_ts").select(
        *CALL_COLUMNS, "copies", verdict.alias("verdict")
    )


def accepted_calls(agency_event: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per valid call key, with ``created_at`` and the requested attributes of the accepted version.

    Tiebreaker columns after the last requested attribute cannot affect the result, so they
    are not read.
    """
    order_cols = CALL_ATTRIBUTES[
        : max((CALL_ATTRIBUTES.index(name) + 1 for name in attributes), default=0)
    ]
    keyed_df = drop_null_rows(
        empty_as_null(agency_event, [*CALL_KEY, *order_cols]), CALL_KEY
    )
    calls = (
        top_n_per_key(keyed_df, CALL_KEY, latest_version_order(order_cols))
        if order_cols
        else keyed_df.select(*CALL_KEY).distinct()
    )
    return with_parsed_timestamps(
        calls.select(*CALL_KEY, *attributes), created_at="ad_ts"
    ).where("created_at IS NOT NULL")


def with_open_seconds(calls: DataFrame) -> DataFrame:
    """Add ``open_seconds`` to accepted calls; null if ``xdts`` is missing, unparseable or before the creation time."""
    open_seconds = seconds_between("created_at", "closed_at")
    parsed_df = with_parsed_timestamps(calls, closed_at="xdts")
    return parsed_df.select(
        *calls.columns, F.when(open_seconds >= 0, open_seconds).alias("open_seconds")
    )


def get_event_locations(
    common_event: DataFrame, columns: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Deduplicate locations to one per event, keeping the first in ascending order of ``columns``."""
    locations = empty_as_null(drop_null_rows(common_event, ["eid"]), ["eid", *columns])
    return top_n_per_key(locations, ["eid"], asc_nulls_last(columns))


def with_normalized_address(df: DataFrame) -> DataFrame:
    """Normalize the street address columns so that comparisons ignore case and padding."""
    return df.withColumns(
        {col_name: normalize_address_part(col_name) for col_name in ADDRESS_COLUMNS}
    )


def get_event_creation_times(agency_event: DataFrame) -> DataFrame:
    """Return the ``created_at`` of each event's earliest accepted call.

    All versions of a call have the same creation time, so no deduplication is needed.
    """
    parsed_df = with_parsed_timestamps(
        empty_as_null(agency_event, CALL_KEY), created_at="ad_ts"
    )
    return (
        parsed_df.where(call_reject_reason().isNull())
        .groupBy("eid")
        .agg(F.min("created_at").alias("created_at"))
    )


def get_events_with_address(
    agency_event: DataFrame, common_event: DataFrame
) -> DataFrame:
    """Return events that have a street number and name, with ``created_at`` and the normalized address."""
    addresses = with_normalized_address(
        get_event_locations(common_event, ADDRESS_COLUMNS)
    )
    return get_event_creation_times(agency_event).join(
        drop_null_rows(addresses, ["estnum", "efeanme"]), "eid"
    )
