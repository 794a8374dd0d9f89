"""Transformations on the change feed, a single log of inserts and updates for all four source tables.

``src_table`` identifies a change's table and ``visible_at`` is when it first became readable.
``change_id`` increases in write order, and rows with the same ID are duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import with_parsed_timestamps
from callboard.functions.text import empty_as_null
from callboard.functions.times import time_literal
from callboard.operators.joins import join_on, anti_join
from callboard.operators.ordered import (
    OrderedGroupScanner,
    max_before,
    min_after,
    sum_before,
)
from callboard.operators.rows import (
    top_n_per_key,
    any_null,
    union_by_name,
    drop_null_rows,
)
from callboard.schemas import CALL_KEY, SOURCE_COLUMNS

# Changes to these tables are upserted by key. The other tables are append-only.
VERSION_KEYS = {"agency_event": CALL_KEY, "common_event": ("eid",)}


def get_change_columns(table: str) -> list[str]:
    """Return the feed columns that describe a change to the given table."""
    return list(dict.fromkeys([*SOURCE_COLUMNS[table], "change_id", "visible_at"]))


def get_table_changes(feed: DataFrame, table: str) -> DataFrame:
    """Return the raw changes for one source table, including duplicates and empty strings."""
    return feed.where(F.col("src_table") == table).selectExpr(
        *get_change_columns(table)
    )


def get_keyed_changes(feed: DataFrame, table: str) -> DataFrame:
    """Return call or location changes with no null key columns, after converting empty strings to null."""
    return drop_null_rows(
        empty_as_null(get_table_changes(feed, table)), VERSION_KEYS[table]
    )


def deduplicate_changes(changes: DataFrame, seen_changes: DataFrame) -> DataFrame:
    """Drop duplicate changes and those already in ``seen_changes``, which must be unique per ``change_id``."""
    return (
        changes.distinct()
        .join(seen_changes.select("change_id"), "change_id", "left_anti")
        .selectExpr(*changes.columns)
    )


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, with a ``reason`` of ``unknown_table`` or ``null_key``."""
    reason = F.when(
        F.isnull("src_table") | ~F.col("src_table").isin(*SOURCE_COLUMNS),
        "unknown_table",
    )
    for table, key_cols in VERSION_KEYS.items():
        reason = reason.when(
            (F.col("src_table") == table) & any_null(key_cols), "null_key"
        )
    return empty_as_null(feed).withColumn("reason", reason).where("reason IS NOT NULL")


def apply_versions(target_df: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Apply all of the feed's keyed changes for a table using :func:`upsert_versions`."""
    return upsert_versions(target_df, get_keyed_changes(feed, table), table)


def upsert_versions(target_df: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Upsert each key's latest change from :func:`get_keyed_changes`, replacing all existing rows for that key.

    ``target_df`` stores the ``change_id`` that produced each row (null for original rows), so a
    redelivered or out-of-order change cannot overwrite a newer one.
    """
    key_cols = VERSION_KEYS[table]
    versions = union_by_name(
        [target_df.where("change_id IS NOT NULL"), changes.drop("visible_at")]
    )
    unchanged_df = anti_join(target_df.where("change_id IS NULL"), versions, key_cols)
    return union_by_name(
        [unchanged_df, top_n_per_key(versions, key_cols, [F.desc("change_id")])]
    )


def get_call_visibility_times(
    feed: DataFrame, common_event: DataFrame, created_after: datetime
) -> DataFrame:
    """Return each new call with ``created_at`` and when it (``first_visible_at``) and its location became visible.

    ``located_at`` is null for an event without a location. Locations in ``common_event`` count as always visible.
    """
    calls = (
        get_keyed_changes(feed, "agency_event")
        .groupBy(*CALL_KEY)
        .agg(F.min("visible_at").alias("first_visible_at"))
    )
    new_calls = with_parsed_timestamps(calls, created_at="ad_ts").where(
        F.col("created_at") > time_literal(created_after)
    )
    existing_locations = common_event.select(
        "eid", time_literal(datetime.min).alias("visible_at")
    )
    locations = union_by_name(
        [
            existing_locations,
            get_table_changes(feed, "common_event").select("eid", "visible_at"),
        ]
    )
    return join_on(
        new_calls,
        locations.groupBy("eid").agg(F.min("visible_at").alias("located_at")),
        ["eid"],
        "left",
    )


def call_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 call history, collapsing consecutive changes with the same agency, type and closed state."""
    changes = get_keyed_changes(feed, "agency_event").selectExpr(
        *CALL_KEY,
        "change_id",
        "struct(ag_id, tycod, sub_tycod, xdts IS NOT NULL AS is_closed) AS state",
    )
    versions = (
        OrderedGroupScanner.split(
            changes.distinct(), CALL_KEY, ["change_id"], sized_by=changes
        )
        .with_running(previous=max_before(F.struct("change_id", "state")))
        .where("NOT state <=> previous.state")
        .with_running(
            earlier=sum_before(F.lit(1)), to_change_id=min_after(F.col("change_id"))
        )
    )
    return versions.rows.selectExpr(
        *CALL_KEY,
        "int(earlier + 1) AS version_no",
        "state.*",
        "change_id AS from_change_id",
        "to_change_id",
    )
