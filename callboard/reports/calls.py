"""Time series and summary reports on calls."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.schedule import Schedule
from callboard.functions.stamps import (
    in_lookback,
    is_expired,
    latest_cutoff_second,
    with_parsed_timestamps,
)
from callboard.functions.text import empty_as_null
from callboard.functions.times import (
    MINUTE,
    SECOND,
    ceil_to,
    floor_to,
    timestamp_to_seconds,
    seconds_between,
    seconds_to_timestamp,
    time_literal,
)
from callboard.operators.joins import semi_join
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import get_arrival_records, usable_lines
from callboard.plans.records import with_unit_counts
from callboard.schemas import CALL_KEY, DISPATCH_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize


def call_times(
    agency_event: DataFrame,
    poll_time: datetime,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each call row's parsed timestamps, age, and lookback and expiry flags as of ``poll_time``."""
    has_creation_time = F.isnotnull("ad_ts")
    timestamp_cols = {"created_at": "ad_ts", "updated_at": "udts", "closed_at": "xdts"}
    return with_parsed_timestamps(empty_as_null(agency_event), **timestamp_cols).select(
        *CALL_KEY,
        *timestamp_cols,
        seconds_between("created_at", time_literal(poll_time)).alias("age_seconds"),
        (
            has_creation_time & in_lookback("ad_ts", poll_time, settings.call_lookback)
        ).alias("in_call_lookback"),
        (
            has_creation_time & in_lookback("ad_ts", poll_time, settings.unit_lookback)
        ).alias("in_unit_lookback"),
        (has_creation_time & is_expired("ad_ts", poll_time, settings.retention)).alias(
            "expired"
        ),
    )


def poll_windows(
    agency_event: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the total and newly seen calls that each poll reads, per agency and lookback.

    A call is read from the first poll after its creation until it leaves the lookback window. Calls
    are pre-aggregated by first and last poll before that range is exploded into one row per poll.
    """

    def build_lookback_struct(lookback: timedelta) -> Column:
        return F.struct(
            F.lit(lookback // MINUTE).alias("lookback_minutes"),
            floor_to(F.col("cutoff") + lookback // SECOND, settings.interval).alias(
                "last_poll"
            ),
        )

    calls = accepted_calls(agency_event, "ag_id").select(
        "ag_id",
        ceil_to(timestamp_to_seconds("created_at") + 1, settings.interval).alias(
            "first_poll"
        ),
        latest_cutoff_second("ad_ts", "created_at").alias("cutoff"),
    )
    lookbacks = sorted({settings.call_lookback, settings.unit_lookback})
    return (
        calls.select(
            "ag_id",
            "first_poll",
            F.inline(F.array(*map(build_lookback_struct, lookbacks))),
        )
        .where("first_poll <= last_poll")
        .groupBy("lookback_minutes", "ag_id", "first_poll", "last_poll")
        .count()
        .withColumn(
            "poll",
            F.explode(
                F.sequence(
                    "first_poll", "last_poll", F.lit(settings.interval // SECOND)
                )
            ),
        )
        .groupBy(
            "lookback_minutes",
            seconds_to_timestamp(F.col("poll")).alias("poll_at"),
            "ag_id",
        )
        .agg(
            F.expr("sum(count) AS call_count"),
            F.expr("sum(if(poll = first_poll, count, 0)) AS new_calls"),
        )
    )


def open_calls_by_poll(
    agency_event: DataFrame,
    schedule: Schedule,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count each agency's open source calls at every poll, and how many of them exceed the retention period.

    Uses a running sum of +1 when a call opens and -1 when it closes, so the cost does not depend on
    how long calls stay open. Calls with an unparseable close timestamp are treated as never open.
    """
    sentinel_poll = schedule.last_number + 1

    def first_poll_at_or_after(seconds: Column) -> Column:
        return F.least(schedule.number_at_or_after(seconds), F.lit(sentinel_poll))

    calls = (
        with_parsed_timestamps(
            accepted_calls(agency_event, "ag_id", "xdts"), closed_at="xdts"
        )
        .where("xdts IS NULL OR closed_at > created_at")
        .select(
            "ag_id",
            first_poll_at_or_after(timestamp_to_seconds("created_at")).alias("opens"),
            first_poll_at_or_after(
                timestamp_to_seconds("created_at") + (settings.retention // SECOND + 1)
            ).alias("ages"),
            F.when(F.isnull("xdts"), sentinel_poll)
            .otherwise(first_poll_at_or_after(timestamp_to_seconds("closed_at")))
            .alias("closes"),
        )
    )
    deltas = calls.selectExpr(
        "ag_id",
        "stack(3, opens, 1, 0, least(ages, closes), 0, 1, closes, -1, -1) AS (poll, opened, aged)",
    )
    agency_window = Window.partitionBy("ag_id").orderBy("poll")
    running_totals = (
        deltas.groupBy("ag_id", "poll")
        .agg(F.sum("opened").alias("opened"), F.sum("aged").alias("aged"))
        .withColumns(
            {
                "open_calls": F.sum("opened").over(agency_window),
                "overdue_calls": F.sum("aged").over(agency_window),
                "until": F.lead("poll").over(agency_window) - 1,
            }
        )
    )
    return (
        running_totals.where("open_calls > 0")
        .withColumn("poll", F.explode(F.sequence("poll", "until")))
        .select(
            schedule.time_of(F.col("poll")).alias("poll_at"),
            "ag_id",
            "open_calls",
            "overdue_calls",
        )
    )


def event_summary(
    agency_event: DataFrame,
    evcom: DataFrame,
    un_hi: DataFrame,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize each event across all agencies. Each table is aggregated to one row per event before joining."""
    calls = materialize(accepted_calls(agency_event, "ag_id", "xdts"))
    events = calls.groupBy("eid").agg(
        F.expr("count(*) AS call_count"),
        F.expr("count_if(xdts IS NULL) AS open_calls"),
        F.expr("count(DISTINCT ag_id) AS agency_count"),
        F.expr("min(created_at) AS created_at"),
        F.expr(
            "min_by(ag_id, struct(created_at, ag_id IS NULL, ag_id)) AS first_ag_id"
        ),
    )
    arrivals = semi_join(get_arrival_records(un_hi, settings), calls, DISPATCH_KEY)
    unit_counts = arrivals.groupBy("eid").agg(
        F.count_distinct("ag_id", "unid").alias("arrived_units")
    )
    line_counts = (
        usable_lines(evcom, settings)
        .groupBy("eid")
        .agg(F.count("*").alias("line_count"))
    )
    return (
        events.join(unit_counts, "eid", "left")
        .join(line_counts, "eid", "left")
        .fillna(0, ["arrived_units", "line_count"])
    )


def call_volume_rollup(
    agency_event: DataFrame, un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up calls and arrived units by agency, type and subtype; ``depth`` is the number of grouping columns."""
    rollup_cols = ("ag_id", "tycod", "sub_tycod")
    calls = with_unit_counts(
        accepted_calls(agency_event, *rollup_cols), un_hi, settings
    ).fillna(0, ["unit_count"])
    totals = calls.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("call_count"),
        F.count_distinct("eid").alias("event_count"),
        F.avg("unit_count").alias("mean_units"),
        F.max("unit_count").alias("max_units"),
    )
    return totals.select(
        "depth", *rollup_cols, "call_count", "event_count", "mean_units", "max_units"
    )
