"""Backtest the coverage and cost of alternative lookback and retention settings on historical data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import latest_cutoff_second
from callboard.functions.times import (
    MINUTE,
    SECOND,
    ceil_to,
    floor_to,
    timestamp_to_seconds,
    seconds_between,
    time_literal,
)
from callboard.operators.ordered import sum_after, sum_before
from callboard.operators.rows import union_by_name, drop_null_rows
from callboard.operators.timeline import add_as_of_aggregates
from callboard.plans.calls import accepted_calls, with_open_seconds
from callboard.plans.feed import get_call_visibility_times
from callboard.plans.logs import get_arrival_records, get_first_arrivals
from callboard.schemas import DISPATCH_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings


def call_lookback_tuning(
    feed: DataFrame,
    common_event: DataFrame,
    created_after: datetime,
    until: datetime,
    lookback_minutes: Sequence[int],
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each call lookback, count the new calls that no poll would merge and the total merges across all calls.

    Only calls that receive a location and whose longest lookback has elapsed by ``until`` are evaluated.
    """
    calls = get_call_visibility_times(feed, common_event, created_after).where(
        F.isnotnull("located_at")
        & (F.col("created_at") <= time_literal(until - max(lookback_minutes) * MINUTE))
    )
    call_counts = calls.groupBy(
        ceil_to(
            timestamp_to_seconds(F.greatest("first_visible_at", "located_at")),
            settings.interval,
        ).alias("first_poll"),
        latest_cutoff_second("ad_ts", "created_at").alias("cutoff"),
    ).count()
    last_poll = floor_to(F.expr("cutoff + lookback_minutes * 60"), settings.interval)
    return (
        call_counts.withColumn(
            "lookback_minutes", F.explode(F.lit(list(lookback_minutes)))
        )
        .withColumn(
            "polls",
            F.floor((last_poll - F.col("first_poll")) / (settings.interval // SECOND))
            + 1,
        )
        .groupBy("lookback_minutes")
        .agg(
            F.expr("sum(count) AS call_count"),
            F.expr("sum(if(polls > 0, 0, count)) AS missed_calls"),
            F.expr("sum(greatest(polls, 0) * count) AS merges"),
        )
    )


def unit_lookback_tuning(
    agency_event: DataFrame,
    un_hi: DataFrame,
    lookback_minutes: Sequence[int],
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each agency and unit lookback, count captured arrivals and calls with all of their arrivals captured."""
    calls = accepted_calls(agency_event, "ag_id").select(
        *DISPATCH_KEY, timestamp_to_seconds("created_at").alias("second")
    )
    arrivals = drop_null_rows(get_arrival_records(un_hi, settings), ["unid"])
    one = F.lit(1)
    first_arrivals = get_first_arrivals(arrivals).withColumn(
        "second", timestamp_to_seconds("visible_at")
    )
    sizing_df = union_by_name([arrivals, agency_event])
    lookback_seconds = [minutes * 60 for minutes in lookback_minutes]
    calls_with_counts = add_as_of_aggregates(
        calls,
        first_arrivals,
        DISPATCH_KEY,
        "second",
        sizing_df,
        lookback_seconds,
        seen=sum_before(one),
        late=sum_after(one),
    )
    return (
        calls_with_counts.where("seen + late > 0")
        .groupBy("ag_id", F.expr("int(delay div 60) AS lookback_minutes"))
        .agg(
            F.expr("sum(seen + late) AS arrivals"),
            F.expr("sum(seen) AS captured_arrivals"),
            F.expr("count(*) AS call_count"),
            F.expr("count_if(late = 0) AS complete_calls"),
        )
    )


def retention_tuning(
    agency_event: DataFrame,
    clock: datetime,
    retention_minutes: Sequence[int],
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each call type and retention, count the calls that would be evicted while still open.

    ``cut_short`` counts closed calls that were open longer than the retention, plus open calls that already
    exceed it at ``clock``. ``lingering_seconds`` is the total time the other closed calls would stay on the board
    after closing, since polls miss closures after the lookback. Calls with an invalid closing time are excluded.
    """
    calls = with_open_seconds(accepted_calls(agency_event, "tycod", "xdts"))
    age = F.when(
        F.isnull("xdts"), seconds_between("created_at", time_literal(clock))
    ).otherwise(F.col("open_seconds"))
    closed_after_lookback = f"open_seconds > {settings.call_lookback // SECOND}"
    return (
        drop_null_rows(calls.withColumn("age", age), ["age"])
        .withColumn("retention_minutes", F.explode(F.lit(list(retention_minutes))))
        .withColumn("time_left", F.expr("retention_minutes * 60 - age"))
        .groupBy("tycod", "retention_minutes")
        .agg(
            F.expr("count(xdts) AS closed_calls"),
            F.expr("count_if(xdts IS NULL) AS open_calls"),
            F.expr("count_if(time_left < 0) AS cut_short"),
            F.expr(
                f"sum(if({closed_after_lookback}, greatest(time_left, 0), 0)) AS lingering_seconds"
            ),
        )
    )
