"""Predefined reports over a directory of exported tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.functions.noise import NOISE_RULES, NoiseRule
from callboard.reports import (
    audit,
    calls,
    changes,
    comments,
    incidents,
    polls,
    tuning,
    units,
)
from callboard.settings import (
    DEFAULT_SETTINGS,
    EXPORTED_AT,
    POLLS_BEFORE_EXPORT,
    FEED_ENDS_AT,
    RECORDED_POLLS,
    PollSettings,
)
from callboard.sources.tables import TableFolder

# The default rules with the slashed-code rule restricted to letters, so readings such as "120/80" are preserved.
RULES_PRESERVING_READINGS = tuple(
    NoiseRule("N2", r"[A-Z,]{3,}/", marker="/") if rule.rule_id == "N2" else rule
    for rule in NOISE_RULES
)


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return TableFolder(spark, data_dir).read_all(*names)


def call_times(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each call's parsed timestamps and the cutoffs it passes."""
    return calls.call_times(
        *_read_tables(spark, data_dir, "agency_event"), clock, settings
    )


def poll_windows(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the calls read by each poll, per agency and for both lookbacks."""
    return calls.poll_windows(*_read_tables(spark, data_dir, "agency_event"), settings)


def event_summary(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate calls from all agencies into one record per event."""
    return calls.event_summary(
        *_read_tables(spark, data_dir, "agency_event", "evcom", "un_hi"), settings
    )


def call_volume_rollup(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count calls and arrived units by agency, type and subtype, with subtotals."""
    return calls.call_volume_rollup(
        *_read_tables(spark, data_dir, "agency_event", "un_hi"), settings
    )


def unmatched_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source rows that a poll drops because they have no matching call or location."""
    return audit.unmatched_source_rows(TableFolder(spark, data_dir).sources())


def missed_calls(
    spark: SparkSession,
    data_dir: str,
    created_after: datetime = EXPORTED_AT,
    until: datetime = FEED_ENDS_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return calls that never reach the board because the call or its location arrives too late."""
    return audit.missed_calls(
        *_read_tables(spark, data_dir, "change_feed", "common_event"),
        created_after,
        until,
        settings,
    )


def stale_board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open board rows whose source call is missing, closed, reassigned or has changed type."""
    return audit.stale_board_rows(
        *_read_tables(spark, data_dir, "call_board", "agency_event")
    )


def undercounted_calls(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open calls that show fewer units on the board than have arrived."""
    return audit.undercounted_calls(
        *_read_tables(spark, data_dir, "call_board", "un_hi"), settings
    )


def feed_delays(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure change feed lag behind the dispatch system, per source table and poll."""
    return audit.feed_delays(*_read_tables(spark, data_dir, "change_feed"), settings)


def ordered_comment_lines(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each event's usable lines with their line number and start position in the untruncated narrative."""
    return comments.ordered_comment_lines(
        *_read_tables(spark, data_dir, "evcom"), settings
    )


def narrative_overflow(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return events whose narrative exceeds the length limit, and how much is truncated."""
    return comments.narrative_overflow(
        *_read_tables(spark, data_dir, "evcom"), settings
    )


def late_comment_loss(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count narrative lines that arrive after the lookback ends, per agency and call type."""
    return comments.late_comment_loss(
        *_read_tables(spark, data_dir, "agency_event", "evcom"), settings
    )


def noise_rule_hits(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the lines each noise rule drops, and how many of them match no other rule."""
    return comments.noise_rule_hits(*_read_tables(spark, data_dir, "evcom"), settings)


def noise_rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_rules: Sequence[NoiseRule] = NOISE_RULES,
    new_rules: Sequence[NoiseRule] = RULES_PRESERVING_READINGS,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the narratives that would change under the new noise rules."""
    return comments.noise_rule_change_impact(
        *_read_tables(spark, data_dir, "evcom"), old_rules, new_rules, settings
    )


def frequent_line_shapes(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.002,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the most frequent shapes (digit-masked text) among lines that pass the noise rules."""
    return comments.frequent_line_shapes(
        *_read_tables(spark, data_dir, "evcom"), share, settings
    )


def unit_response_times(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per unit and call, with its response time and time until cleared."""
    return units.unit_response_times(*_read_tables(spark, data_dir, "un_hi"), settings)


def peak_units_on_scene(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each call's total arrived units with its peak concurrent units on scene."""
    return units.peak_units_on_scene(*_read_tables(spark, data_dir, "un_hi"), settings)


def approx_arrived_units(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct arrived units per agency and day, with totals."""
    return units.approx_arrived_units(*_read_tables(spark, data_dir, "un_hi"), settings)


def approx_arrival_percentiles(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of the time to first unit arrival, per call type."""
    return units.approx_arrival_percentiles(
        *_read_tables(spark, data_dir, "agency_event", "un_hi"), settings
    )


def call_lookback_tuning(
    spark: SparkSession,
    data_dir: str,
    created_after: datetime = EXPORTED_AT,
    until: datetime = FEED_ENDS_AT,
    lookback_minutes: Sequence[int] = range(2, 31, 2),
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count missed calls and total merges for each candidate call lookback."""
    tables = _read_tables(spark, data_dir, "change_feed", "common_event")
    return tuning.call_lookback_tuning(
        *tables, created_after, until, lookback_minutes, settings
    )


def unit_lookback_tuning(
    spark: SparkSession,
    data_dir: str,
    lookback_minutes: Sequence[int] = range(5, 61, 5),
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The arrivals that each of several unit lookbacks would capture."""
    return tuning.unit_lookback_tuning(
        *_read_tables(spark, data_dir, "agency_event", "un_hi"),
        lookback_minutes,
        settings,
    )


def retention_tuning(
    spark: SparkSession,
    data_dir: str,
    retention_minutes: Sequence[int] = range(30, 361, 30),
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report the open calls each candidate retention would evict, and how long closed calls would stay on the board."""
    return tuning.retention_tuning(
        *_read_tables(spark, data_dir, "agency_event"),
        clock,
        retention_minutes,
        settings,
    )


def linked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events that dispatchers linked, directly or transitively, into incidents."""
    return incidents.linked_incidents(
        *_read_tables(spark, data_dir, "agency_event", "evcom")
    )


def duplicate_event_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of duplicate events to its root event."""
    return incidents.duplicate_event_roots(
        *_read_tables(spark, data_dir, "agency_event", "evcom")
    )


def repeat_address_events(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The events at an address that had another event within the retention: likely second reports."""
    return incidents.repeat_address_events(
        *_read_tables(spark, data_dir, "agency_event", "common_event"),
        settings.retention,
    )
