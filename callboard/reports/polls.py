"""Reports on polls replayed against an initially empty board.

See :meth:`callboard.plans.history.History.call_versions` for the columns used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.times import SECOND, timestamp_to_seconds
from callboard.operators.rows import union_by_name
from callboard.plans.history import History
from callboard.schemas import CALL_KEY

# Maps each run log metric to (filter on merged versions, first poll, last poll) SQL expressions.
_METRIC_POLL_RANGES = {
    "merged_calls": [("true", "merge_from", "merge_to")],
    "inserted_calls": [
        ("merge_from = first_merge", "merge_from", "merge_from"),
        ("is_closed", "merge_from + 1", "least(merge_to + 1, last_call_poll)"),
    ],
    "closed_calls": [("is_closed", "merge_from", "merge_to")],
    "expired_calls": [("is_final AND NOT is_closed", "expires", "expires")],
    "board_rows": [
        ("NOT is_closed", "merge_from", "if(is_final, expires - 1, merge_to)")
    ],
}


def poll_run_log(history: History) -> DataFrame:
    """Count the calls merged, inserted and evicted by each poll, and the resulting board size.

    A closed call that is still within the lookback is reinserted and evicted by every poll.
    Versions with the same poll range are pre-aggregated before the range is exploded.
    """
    schedule = history.schedule
    ranges_sql = ", ".join(
        f"struct('{metric}' AS measure, {condition} AS applies, {start} AS start, {stop} AS stop)"
        for metric, poll_ranges in _METRIC_POLL_RANGES.items()
        for condition, start, stop in poll_ranges
    )
    metric_counts = (
        _get_merged_versions(history)
        .selectExpr(f"inline(array({ranges_sql}))")
        .withColumn("stop", F.least("stop", F.lit(schedule.last_number)))
        .where("applies AND start <= stop")
        .groupBy("measure", "start", "stop")
        .count()
        .selectExpr("explode(sequence(start, stop)) AS poll", "measure", "count")
    )
    all_polls = history.changes.spark.range(
        schedule.last_number + 1, numPartitions=1
    ).toDF("poll")
    agg_exprs = (
        F.expr(f"sum(if(measure = '{metric}', count, 0)) AS {metric}")
        for metric in _METRIC_POLL_RANGES
    )
    return (
        union_by_name([metric_counts, all_polls])
        .groupBy(schedule.time_of(F.col("poll")).alias("poll_at"))
        .agg(*agg_exprs)
    )


def board_stays(history: History) -> DataFrame:
    """Return each run of consecutive polls that left a call on the board, with its exit reason."""
    schedule = history.schedule
    call_window = Window.partitionBy(*CALL_KEY).orderBy("poll")
    stays = (
        _get_merged_versions(history)
        .withColumn("was_closed", F.lag("is_closed", 1, True).over(call_window))
        .where("is_closed != was_closed")
        .withColumn("closes", F.lead("merge_from").over(call_window))
        .where("NOT is_closed")
        .withColumn(
            "expires", F.expr(f"if(expires <= {schedule.last_number}, expires, NULL)")
        )
    )
    return stays.select(
        *CALL_KEY,
        schedule.time_of(F.col("merge_from")).alias("entered_at"),
        schedule.time_of(F.coalesce("closes", "expires")).alias("left_at"),
        F.when(F.isnotnull("closes"), "closed")
        .when(F.isnotnull("expires"), "expired")
        .alias("exit_reason"),
    )


def _get_merged_versions(history: History) -> DataFrame:
    """Return merged call versions with ``is_closed`` and ``expires``, the poll at which the call expires."""
    expiry_second = timestamp_to_seconds("created_at") + (
        history.settings.retention // SECOND + 1
    )
    return (
        history.call_versions()
        .where("merged")
        .withColumns(
            {
                "is_closed": F.isnotnull("xdts"),
                "expires": history.schedule.number_at_or_after(expiry_second),
            }
        )
    )
