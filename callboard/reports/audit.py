"""Data quality audits for records that polling drops, reads late or leaves stale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import latest_cutoff_second, with_parsed_timestamps
from callboard.functions.text import empty_as_null
from callboard.functions.times import (
    SECOND,
    ceil_to,
    floor_to,
    timestamp_to_seconds,
    seconds_to_timestamp,
    time_literal,
)
from callboard.operators.joins import join_on, semi_join_large, anti_join
from callboard.operators.rows import union_by_name
from callboard.plans.board import drop_closed
from callboard.plans.calls import accepted_calls
from callboard.plans.feed import get_call_visibility_times
from callboard.plans.logs import get_arrival_records, count_units
from callboard.schemas import CALL_KEY, DISPATCH_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.tables import Sources

# Maps each problem to (table to check, table expected to contain a match, join keys).
_UNMATCHED_ROW_CHECKS = {
    "call_without_location": ("agency_event", "common_event", ("eid",)),
    "location_without_call": ("common_event", "agency_event", ("eid",)),
    "comment_without_call": ("evcom", "agency_event", ("eid",)),
    "unit_without_call": ("un_hi", "agency_event", DISPATCH_KEY),
}

# The timestamp column that records when each table's changes were written. Locations have none.
_WRITE_TIME_COLUMNS = {"agency_event": "udts", "evcom": "cdts", "un_hi": "cdts"}


def unmatched_source_rows(sources: Sources) -> DataFrame:
    """Count the source rows that a poll's inner joins drop, per event. Rows are aggregated before the anti join."""

    def count_unmatched(
        problem: str, table: str, reference_table: str, join_keys: tuple[str, ...]
    ) -> DataFrame:
        counts_df = (
            empty_as_null(sources[table].select(*join_keys)).groupBy(*join_keys).count()
        )
        return anti_join(counts_df, sources[reference_table], join_keys).select(
            F.lit(problem).alias("problem"), "eid", "count"
        )

    unmatched_df = union_by_name(
        count_unmatched(problem, *check)
        for problem, check in _UNMATCHED_ROW_CHECKS.items()
    )
    return unmatched_df.groupBy("problem", "eid").agg(F.sum("count").alias("row_count"))


def missed_calls(
    feed: DataFrame,
    common_event: DataFrame,
    created_after: datetime,
    until: datetime,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return new calls that never reach the board because the call is late or its location is late or missing.

    Only calls whose last eligible poll is at or before ``until`` are evaluated.
    """
    last_poll = floor_to(
        latest_cutoff_second("ad_ts", "created_at") + settings.call_lookback // SECOND,
        settings.interval,
    )
    reason_expr = """CASE WHEN first_visible_at > last_poll_at THEN 'late_call'
                     WHEN located_at IS NULL THEN 'no_location'
                     WHEN located_at > last_poll_at THEN 'late_location' END AS reason"""
    return (
        get_call_visibility_times(feed, common_event, created_after)
        .withColumn("last_poll_at", seconds_to_timestamp(last_poll))
        .where(F.col("last_poll_at") <= time_literal(until))
        .selectExpr(*CALL_KEY, "last_poll_at", "first_visible_at", reason_expr)
        .where("reason IS NOT NULL")
    )


def stale_board_rows(board: DataFrame, agency_event: DataFrame) -> DataFrame:
    """Return open board rows whose source call is missing, closed, or has a different agency or type."""
    open_rows = drop_closed(empty_as_null(board))
    compare_cols = ("ag_id", "tycod", "sub_tycod", "xdts")
    calls = accepted_calls(
        semi_join_large(agency_event, open_rows, ["eid"]), *compare_cols
    )
    finding_expr = """CASE WHEN source IS NULL THEN 'no_source'
                      WHEN source.xdts IS NOT NULL THEN 'closed'
                      WHEN NOT source.ag_id <=> ag_id THEN 'handed_over'
                      WHEN NOT (source.tycod <=> tycod AND source.sub_tycod <=> sub_tycod) THEN 'retyped'
                 END AS finding"""
    return (
        join_on(
            open_rows,
            calls.select(*CALL_KEY, F.struct(*compare_cols).alias("source")),
            CALL_KEY,
            "left",
        )
        .selectExpr(
            *CALL_KEY,
            finding_expr,
            "ag_id AS board_ag_id",
            "source.ag_id AS source_ag_id",
            "source.xdts AS source_xdts",
        )
        .where("finding IS NOT NULL")
    )


def undercounted_calls(
    board: DataFrame, un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open calls that show fewer units on the board than have arrived, which may stop a trigger from firing.

    If a call has several board rows, its highest count is used.
    """
    open_rows = drop_closed(empty_as_null(board))
    board_counts = open_rows.groupBy(*DISPATCH_KEY, "ad_ts").agg(
        F.expr("zeroifnull(max(unit_count)) AS board_units")
    )
    arrival_counts = count_units(
        semi_join_large(get_arrival_records(un_hi, settings), open_rows, DISPATCH_KEY)
    )
    undercounted_df = join_on(board_counts, arrival_counts, DISPATCH_KEY).where(
        "board_units < unit_count"
    )
    return undercounted_df.selectExpr(
        *CALL_KEY, "ag_id", "board_units", "unit_count AS arrived_units"
    )


def feed_delays(
    feed: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the latency between a change being written and becoming visible, per source table and poll.

    A change is late if its delay exceeds the call lookback. Changes with an unparseable timestamp
    are counted but excluded from the delay statistics.
    """
    src_table = F.col("src_table")
    write_time = F.coalesce(
        *(
            F.when(src_table == name, F.col(column))
            for name, column in _WRITE_TIME_COLUMNS.items()
        )
    )
    changes = feed.where(src_table.isin(*_WRITE_TIME_COLUMNS)).select(
        "change_id", src_table, "visible_at", write_time.alias("stamp")
    )
    return (
        with_parsed_timestamps(changes.distinct(), written_at="stamp")
        .withColumn(
            "delay",
            timestamp_to_seconds("visible_at") - timestamp_to_seconds("written_at"),
        )
        .groupBy(
            src_table,
            seconds_to_timestamp(
                ceil_to(timestamp_to_seconds("visible_at"), settings.interval)
            ).alias("poll_at"),
        )
        .agg(
            F.expr("count(*) AS change_count"),
            F.expr(
                f"count_if(delay > {settings.call_lookback // SECOND}) AS late_changes"
            ),
            F.expr("avg(delay) AS mean_delay_seconds"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )
