"""Schema definitions for the dispatch tables.

A column has the same type in every table. ``ad_ts``, ``udts``, ``xdts`` and ``cdts`` are the raw
timestamp strings for creation, last update, closing and write time; see :mod:`callboard.functions.stamps`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# CALL_KEY identifies a call; DISPATCH_KEY is the join key from a unit record to its call.
CALL_KEY = ("eid", "num_1", "ad_ts")
DISPATCH_KEY = ("eid", "num_1", "ag_id")

ADDRESS_COLUMNS = ("estnum", "edirpre", "efeanme", "efeatyp")
LOCATION_COLUMNS = (*ADDRESS_COLUMNS, "xstreet1", "xstreet2")
_CALL_BASE_COLUMNS = (
    "eid",
    "ag_id",
    "tycod",
    "sub_tycod",
    "ad_ts",
    "udts",
    "xdts",
    "num_1",
)
CALL_COLUMNS = (*_CALL_BASE_COLUMNS, "esz")
LOCATED_CALL_COLUMNS = (*_CALL_BASE_COLUMNS, *LOCATION_COLUMNS, "esz")
BOARD_COLUMNS = (*LOCATED_CALL_COLUMNS, "comments", "unit_count")

SOURCE_COLUMNS = {
    "agency_event": CALL_COLUMNS,
    "common_event": ("eid", *LOCATION_COLUMNS),
    "evcom": ("eid", "cdts", "lin_grp", "lin_ord", "comm_key", "comm", "visible_at"),
    "un_hi": (*DISPATCH_KEY, "unid", "unit_status", "cdts", "visible_at"),
}
_FEED_COLUMNS = dict.fromkeys(
    sum(SOURCE_COLUMNS.values(), ("change_id", "visible_at", "src_table"))
)

# Data types of all non-string columns.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("eid", "change_id", "trigger_id", "subscriber_id", "review_id"), LongType()
    ),
    **dict.fromkeys(
        ("first_trigger_id", "location_change_id", "row_count", "open_calls"),
        LongType(),
    ),
    **dict.fromkeys(
        ("unit_count", "line_count", "call_count", "event_count", "trigger_count"),
        LongType(),
    ),
    **dict.fromkeys(
        ("esz", "lin_grp", "lin_ord", "comm_key", "min_units"), IntegerType()
    ),
    **dict.fromkeys(
        ("visible_at", "reviewed_at", "deadline_at", "fired_at", "poll_at"),
        TimestampNTZType(),
    ),
    **dict.fromkeys(
        ("last_deadline", "silent_from", "resumed_at", "window_end"), TimestampNTZType()
    ),
    **dict.fromkeys(("is_noise", "is_final"), BooleanType()),
    "event_day": DateType(),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema with the given columns, all nullable."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


BOARD_SCHEMA = build_schema(*BOARD_COLUMNS)

TABLE_SCHEMAS = {
    **{name: build_schema(*columns) for name, columns in SOURCE_COLUMNS.items()},
    "call_board": BOARD_SCHEMA,
    "change_feed": build_schema(*_FEED_COLUMNS),
    "alert_trigger": build_schema(
        "trigger_id",
        "trigger_kind",
        "ag_id",
        "tycod",
        "sub_tycod",
        *ADDRESS_COLUMNS,
        "min_units",
    ),
    "alert_subscription": build_schema("subscriber_id", "trigger_id", "email"),
    "comment_review": build_schema(
        "review_id", "eid", "comm", "is_noise", "reviewed_at"
    ),
}
