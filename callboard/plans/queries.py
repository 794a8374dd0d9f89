"""Predefined queries for inspecting what a poll reads from a directory of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.plans import collect
from callboard.plans.logs import usable_lines
from callboard.settings import DEFAULT_SETTINGS, EXPORTED_AT, PollSettings
from callboard.sources.tables import TableFolder


def collect_calls(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the distinct recent calls joined to their event locations."""
    tables = TableFolder(spark, data_dir).read_all("agency_event", "common_event")
    return collect.collect_calls(*tables, clock, settings)


def collect_comments(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each recent call's narrative: its event's usable lines, ordered and truncated to the length limit."""
    tables = TableFolder(spark, data_dir).read_all("agency_event", "evcom")
    return collect.collect_comments(*tables, clock, settings)


def collect_unit_counts(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the number of distinct units that have arrived at each recent call."""
    tables = TableFolder(spark, data_dir).read_all("agency_event", "un_hi")
    return collect.collect_unit_counts(*tables, clock, settings)


def rejected_calls(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the call rows that a poll quarantines, with their location and reject reason."""
    tables = TableFolder(spark, data_dir).read_all("agency_event", "common_event")
    _, rejected_df = collect.split_recent_calls(*tables, clock, settings)
    return rejected_df


def noise_filter(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full comment log, excluding system lines and lines that match a noise rule."""
    lines = usable_lines(TableFolder(spark, data_dir).read("evcom"), settings)
    return lines.select("eid", *settings.narrative.columns)
