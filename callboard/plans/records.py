"""Board records for every call in the archive, with no lookback and no eviction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.joins import join_on
from callboard.operators.narratives import narrative
from callboard.plans.calls import CALL_ATTRIBUTES, accepted_calls, get_event_locations
from callboard.plans.logs import (
    get_arrival_records,
    count_units,
    collect_narrative_lines,
    usable_lines,
)
from callboard.schemas import BOARD_COLUMNS, DISPATCH_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.tables import Sources


def with_unit_counts(
    calls: DataFrame, un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each call's final ``unit_count``, which is null if the call has no arrival record."""
    return join_on(
        calls, count_units(get_arrival_records(un_hi, settings)), DISPATCH_KEY, "left"
    )


def build_call_records(
    sources: Sources, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one board row, plus ``created_at``, for each accepted call whose event has a location."""
    calls = with_unit_counts(
        accepted_calls(sources.agency_event, *CALL_ATTRIBUTES), sources.un_hi, settings
    )
    lines_by_event = collect_narrative_lines(
        usable_lines(sources.evcom, settings), settings, sized_by=sources.evcom
    )
    comments = lines_by_event.select(
        "eid", narrative(F.col("lines"), settings.narrative).alias("comments")
    )
    # Both sides are already unique on eid and partitioned by it, so this join needs no shuffle.
    events = get_event_locations(sources.common_event).join(
        comments.hint("merge"), "eid", "left"
    )
    return join_on(calls, events, ["eid"]).selectExpr(*BOARD_COLUMNS, "created_at")
