"""Predefined trigger queries over a directory of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.alerts import upkeep
from callboard.settings import DEFAULT_SETTINGS, EXPORTED_AT, PollSettings
from callboard.sources.storage import resolve_output_root
from callboard.sources.tables import TableFolder


def backtest_triggers(
    spark: SparkSession, data_dir: str, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each trigger's matches over the full archive, to find triggers that fire too often or never."""
    tables = TableFolder(spark, data_dir).read_all(
        "agency_event", "common_event", "un_hi", "alert_trigger"
    )
    return upkeep.backtest_triggers(*tables, settings)


def audit_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triggers that can never match, have no recipients, are duplicates or no longer exist."""
    return upkeep.audit_triggers(
        *TableFolder(spark, data_dir).read_all("alert_trigger", "alert_subscription")
    )


def propose_location_triggers(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Return addresses with events on at least ``min_days`` days and no location trigger."""
    tables = TableFolder(spark, data_dir).read_all(
        "agency_event", "common_event", "alert_trigger"
    )
    return upkeep.propose_location_triggers(*tables, min_days)
