"""The collection phase of a poll: read recent calls, their narratives and their arrived unit counts.

Lookback filters always use the call's creation timestamp, never that of a comment line or status
record. Each of the other tables is filtered to the recent calls and reduced on its own key before
being joined to them, which avoids join fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.concurrency import run_concurrently
from callboard.functions.stamps import in_lookback
from callboard.functions.text import empty_as_null
from callboard.operators.joins import join_on, semi_join_with_bloom_fallback
from callboard.operators.narratives import narrative
from callboard.operators.rows import asc_nulls_last, flag_top_row_per_key, union_by_name
from callboard.plans.calls import ACCEPTED, classify_call_versions
from callboard.plans.logs import (
    get_arrival_records,
    count_units,
    collect_narrative_lines,
    narrative_lines,
    drop_noise_lines,
)
from callboard.schemas import (
    CALL_COLUMNS,
    CALL_KEY,
    DISPATCH_KEY,
    LOCATED_CALL_COLUMNS,
    LOCATION_COLUMNS,
)
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize
from callboard.sources.tables import Sources


@dataclass(frozen=True)
class PollBatch:
    """Output of the poll at ``clock``: the DataFrames to merge (each unique per key) and the rejected rows."""

    clock: datetime
    calls: DataFrame
    rejected: DataFrame
    comments: DataFrame
    unit_counts: DataFrame


def collect(
    sources: Sources, clock: datetime, settings: PollSettings = DEFAULT_SETTINGS
) -> PollBatch:
    """Compute a poll's calls, comments and unit counts concurrently, checkpointing them for cheap reuse."""
    agency_event = sources.agency_event
    results = run_concurrently(
        sources.spark,
        calls=lambda: split_recent_calls(
            agency_event, sources.common_event, clock, settings
        ),
        comments=lambda: materialize(
            collect_comments(agency_event, sources.evcom, clock, settings)
        ),
        unit_counts=lambda: materialize(
            collect_unit_counts(agency_event, sources.un_hi, clock, settings)
        ),
    )
    return PollBatch(
        clock, *results["calls"], results["comments"], results["unit_counts"]
    )


def filter_recent_calls(
    agency_event: DataFrame, clock: datetime, lookback: timedelta
) -> DataFrame:
    """Return the open and closed call rows inside the lookback window, without validating them."""
    return empty_as_null(
        agency_event.where(in_lookback("ad_ts", clock, lookback)), CALL_COLUMNS
    )


def collect_calls(
    agency_event: DataFrame,
    common_event: DataFrame,
    clock: datetime,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join distinct recent call rows to their event's distinct locations, dropping calls without a location."""
    calls = filter_recent_calls(agency_event, clock, settings.call_lookback)
    locations = _get_call_locations(calls, common_event)
    return join_on(calls.distinct(), locations.distinct(), ["eid"]).selectExpr(
        *LOCATED_CALL_COLUMNS
    )


def split_recent_calls(
    agency_event: DataFrame,
    common_event: DataFrame,
    clock: datetime,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`collect_calls` rows into one accepted row per valid call key and rejected rows with a ``reason``.

    Call versions and event locations are independent, so they are ranked separately. Only the rejected
    rows require joining every version to every location.
    """
    calls = filter_recent_calls(agency_event, clock, settings.call_lookback)
    locations = flag_top_row_per_key(
        _get_call_locations(calls, common_event),
        ["eid"],
        asc_nulls_last(LOCATION_COLUMNS),
    ).drop("copies")
    results = run_concurrently(
        calls.sparkSession,
        calls=lambda: materialize(classify_call_versions(calls)),
        places=lambda: materialize(locations),
    )
    versions = results["calls"]
    ranked_locations = results["places"]
    is_accepted = F.col("verdict") == ACCEPTED
    accepted_df = join_on(
        versions.where(is_accepted), ranked_locations.where("is_best"), ["eid"]
    )
    rejected_pairs = (
        (versions.where(~is_accepted), ranked_locations),
        (versions.where(is_accepted), ranked_locations.where("NOT is_best")),
    )
    rejected_df = union_by_name(
        join_on(*pair, ["eid"]) for pair in rejected_pairs
    ).withColumn("reason", located_call_verdict())
    return materialize(accepted_df.select(*LOCATED_CALL_COLUMNS)), rejected_df.select(
        *LOCATED_CALL_COLUMNS, "reason"
    )


def located_call_verdict() -> Column:
    """Return the call's ``verdict``, or ``spare_location`` for an accepted version with a lower-ranked location."""
    return F.expr(
        f"if(verdict = '{ACCEPTED}' AND NOT is_best, 'spare_location', verdict)"
    )


def collect_comments(
    agency_event: DataFrame,
    evcom: DataFrame,
    clock: datetime,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the narrative for each recent call that has at least one usable comment line.

    All calls of an event share its lines. If a call has n source rows, each line is repeated n times.
    """
    calls = filter_recent_calls(agency_event, clock, settings.call_lookback)
    lines = semi_join_with_bloom_fallback(
        narrative_lines(evcom, settings), calls, ["eid"]
    )
    lines_by_event = collect_narrative_lines(
        drop_noise_lines(lines, settings), settings
    )
    call_row_counts = calls.groupBy(*CALL_KEY).agg(F.count("*").alias("copies"))
    comments_col = narrative(F.col("lines"), settings.narrative, F.col("copies"))
    return join_on(call_row_counts, lines_by_event, ["eid"]).select(
        *CALL_KEY, comments_col.alias("comments")
    )


def collect_unit_counts(
    agency_event: DataFrame,
    un_hi: DataFrame,
    clock: datetime,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the call agency's distinct units that arrived at any time, for each recent call with an arrival record."""
    calls = filter_recent_calls(agency_event, clock, settings.unit_lookback).select(
        *DISPATCH_KEY, "ad_ts"
    )
    unit_counts = count_units(
        semi_join_with_bloom_fallback(
            get_arrival_records(un_hi, settings), calls, DISPATCH_KEY
        )
    )
    return join_on(calls.distinct(), unit_counts, DISPATCH_KEY)


def _get_call_locations(calls: DataFrame, common_event: DataFrame) -> DataFrame:
    return empty_as_null(
        semi_join_with_bloom_fallback(common_event, calls, ["eid"]),
        ["eid", *LOCATION_COLUMNS],
    )
