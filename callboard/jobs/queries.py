"""Entry points that run the batch jobs on a directory of exported tables.

Each job writes to ``output_dir`` (by default, a new directory in shared storage) and returns the
persisted result. Reusing an ``output_dir`` resumes or reruns the previous run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from callboard.functions.stamps import to_stamp
from callboard.functions.times import time_literal
from callboard.jobs import archive, ingest
from callboard.jobs.archive_loads import load_changes
from callboard.jobs.staging import StagingArea, stage_polls
from callboard.operators.rows import create_empty_df, union_by_name
from callboard.plans import board, feed
from callboard.plans.collect import split_recent_calls
from callboard.plans.queries import collect_comments, collect_unit_counts
from callboard.reports import polls
from callboard.schemas import BOARD_COLUMNS, TABLE_SCHEMAS
from callboard.settings import (
    DEFAULT_SETTINGS,
    EXPORTED_AT,
    POLLS_SINCE_EXPORT,
    RECORDED_POLLS,
    PollSettings,
)
from callboard.sources.storage import resolve_output_root
from callboard.sources.tables import Sources, TableFolder

# Read times relative to a poll: just before, just after, and long after polling has stopped.
READER_DELAYS = (timedelta(minutes=-1), timedelta(minutes=1), timedelta(minutes=31))
# End-time offsets of the incremental archive loads; a final load picks up the remaining changes.
LOAD_DELAYS = (timedelta(hours=1), timedelta(hours=2))


def _output_folder(spark: SparkSession, output_dir: str | None) -> TableFolder:
    return TableFolder(spark, resolve_output_root(spark, output_dir))


def stage_and_reset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORTED_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage two consecutive polls, truncating the staging tables after each, and return the row counts."""
    staging_area = StagingArea(_output_folder(spark, output_dir), settings)
    return stage_polls(
        TableFolder(spark, data_dir).sources(),
        staging_area,
        [clock - settings.interval, clock],
    )


def conform_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source tables with their declared schemas and report the status of each column."""
    return ingest.conform_sources(
        TableFolder(spark, data_dir).sources(), _output_folder(spark, output_dir)
    )


def validate_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split call records into accepted rows (one per call) and rejected rows with a rejection reason."""
    return ingest.validate_calls(
        TableFolder(spark, data_dir).read("agency_event"),
        _output_folder(spark, output_dir),
    )


def apply_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into copies of the four source tables and return the merged calls."""
    tables = TableFolder(spark, data_dir)
    merged_sources = ingest.apply_change_feed(
        tables.sources(), tables.read("change_feed"), _output_folder(spark, output_dir)
    )
    return merged_sources.agency_event


def call_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each call's agency, type and status, which the board overwrites."""
    history_df = feed.call_version_history(
        TableFolder(spark, data_dir).read("change_feed")
    )
    return _output_folder(spark, output_dir).write("call_version_history", history_df)


def archive_sources_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the source tables partitioned by each event's first day and return per-partition counts."""
    daily_archive = archive.Archive(_output_folder(spark, output_dir))
    return archive.compute_daily_counts(
        daily_archive.export(TableFolder(spark, data_dir).sources())
    ).drop("open_calls")


def backfill_call_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the full board record of every archived call into a table partitioned by creation date."""
    sources = TableFolder(spark, data_dir).sources()
    return archive.backfill_call_records(
        sources, _output_folder(spark, output_dir), settings
    ).select(*BOARD_COLUMNS)
