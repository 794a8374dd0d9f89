"""The merge phase of a poll: merge the collected batch into the board, then evict closed and expired calls.

These functions expect the board's empty strings to be converted to null already, as in every published board.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from callboard.functions.stamps import in_lookback, is_expired
from callboard.operators.merge import delete_where, update_matched, upsert
from callboard.operators.rows import union_by_name
from callboard.plans.collect import PollBatch
from callboard.schemas import BOARD_COLUMNS, CALL_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings

# The key includes ag_id because a count applies only to the agency that owned the call when it was computed.
UNIT_COUNT_KEY = (*CALL_KEY, "ag_id")


def merge_calls(board: DataFrame, calls: DataFrame) -> DataFrame:
    """Upsert calls, preserving stored narratives and unit counts. ``calls`` must be unique per call key."""
    return upsert(board, calls, CALL_KEY)


def merge_comments(board: DataFrame, comments: DataFrame) -> DataFrame:
    """Update the narratives of calls that are already on the board."""
    return update_matched(board, comments, CALL_KEY)


def merge_unit_counts(board: DataFrame, unit_counts: DataFrame) -> DataFrame:
    """Update the unit counts of board rows that match on call key and agency."""
    return update_matched(board, unit_counts, UNIT_COUNT_KEY)


def drop_closed(board: DataFrame) -> DataFrame:
    """Remove calls that have a close timestamp, even if it cannot be parsed."""
    return board.where("xdts IS NULL")


def drop_expired(
    board: DataFrame, poll_time: datetime, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Remove calls older than the retention period. Calls without a creation timestamp are kept."""
    return delete_where(board, is_expired("ad_ts", poll_time, settings.retention))


def split_by_lookback(
    board: DataFrame, poll_time: datetime, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Split the board into the rows inside the lookback window and all other rows.

    The creation timestamp is part of every merge key, so rows collected within the lookback cannot match
    the other rows. Those can bypass the joins, so most of the board is never shuffled.
    """
    is_in_lookback = in_lookback("ad_ts", poll_time, lookback)
    return board.where(is_in_lookback), delete_where(board, is_in_lookback)


def build_next_board(
    board: DataFrame, batch: PollBatch, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply one poll's batch and return the updated board.

    Calls are merged first, so a new call gets its narrative and unit count in the same poll. Eviction
    runs last, so a call that is already closed when first read never appears. A call that closes after
    leaving the lookback window is not read again and remains until it expires.
    """
    poll_time = batch.clock
    recent_df, older_df = split_by_lookback(
        board.selectExpr(*BOARD_COLUMNS), poll_time, settings.call_lookback
    )
    unit_lookback_df, unchanged_df = split_by_lookback(
        older_df, poll_time, settings.unit_lookback
    )
    recent_df = merge_comments(merge_calls(recent_df, batch.calls), batch.comments)
    merged_df = union_by_name(
        [
            merge_unit_counts(
                union_by_name([recent_df, unit_lookback_df]), batch.unit_counts
            ),
            unchanged_df,
        ]
    )
    return drop_expired(drop_closed(merged_df), poll_time, settings)
