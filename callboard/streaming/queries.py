"""Entry points that run the streaming jobs on a directory of exported tables.

Each function processes all available data in a table as a file stream and returns the job's
stored result. The checkpoint and output tables are written to ``output_dir``, so a later run can
resume from them, or to a new directory in shared storage if it is not given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from callboard.settings import (
    DEFAULT_SETTINGS,
    EXPORTED_AT,
    FEED_ENDS_AT,
    POLLS_SINCE_EXPORT,
    RECORDED_POLLS,
    PollSettings,
)
from callboard.sources.storage import resolve_output_root
from callboard.sources.tables import TableFolder
from callboard.streaming.activity import CallActivityStream
from callboard.streaming.locations import LocatedCallStream
from callboard.streaming.running import CommentStream, UnitAlertStream, UnitCountStream
from callboard.streaming.surges import CallWindowStream
from callboard.streaming.watchdogs import FeedSilenceStream, UnansweredCallStream


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).stream("change_feed")


def stream_call_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain a narrative and an arrived-unit count per call as calls are created and reassigned."""
    static_tables = TableFolder(spark, data_dir).read_all(
        "agency_event", "evcom", "un_hi"
    )
    feed = _read_change_feed(spark, data_dir)
    job = CallActivityStream(
        spark, resolve_output_root(spark, output_dir), *static_tables, settings=settings
    )
    job.drain(feed)
    job.advance(feed)
    return job.activity()


def stream_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain a running narrative per call from the comment lines that arrive within its lookback."""
    tables = TableFolder(spark, data_dir)
    job = CommentStream(
        spark,
        resolve_output_root(spark, output_dir),
        tables.read("agency_event"),
        settings=settings,
    )
    job.drain(tables.stream("evcom"))
    return job.narratives()


def stream_unit_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain a running count of the units that arrive within each call's unit lookback."""
    tables = TableFolder(spark, data_dir)
    job = UnitCountStream(
        spark,
        resolve_output_root(spark, output_dir),
        tables.read("agency_event"),
        settings=settings,
    )
    job.drain(tables.stream("un_hi"))
    return job.unit_counts()


def stream_unit_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fire each arrived-units trigger once per call, when the count reaches its threshold."""
    tables = TableFolder(spark, data_dir)
    static_tables = tables.read_all("agency_event", "alert_trigger")
    job = UnitAlertStream(
        spark, resolve_output_root(spark, output_dir), *static_tables, settings=settings
    )
    job.drain(tables.stream("un_hi"))
    return job.outbox()


def stream_call_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count new calls per service zone in sliding windows to detect surges in call volume."""
    job = CallWindowStream(
        spark, resolve_output_root(spark, output_dir), settings=settings
    )
    job.drain(_read_change_feed(spark, data_dir))
    return job.window_counts()


def stream_locate_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join call changes to their locations, regardless of which arrives first."""
    feed = _read_change_feed(spark, data_dir)
    job = LocatedCallStream(
        spark, resolve_output_root(spark, output_dir), settings=settings
    )
    job.drain(feed)
    job.finish(feed)
    return job.located_calls()


def stream_unanswered_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_after: datetime = EXPORTED_AT,
    until: datetime = FEED_ENDS_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report calls that are still open with no unit arrival when their unit lookback expires."""
    feed = _read_change_feed(spark, data_dir)
    job = UnansweredCallStream(
        spark,
        resolve_output_root(spark, output_dir),
        created_after,
        until,
        settings=settings,
    )
    job.drain(feed)
    job.advance(feed, until)
    return job.unanswered_calls()


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime = FEED_ENDS_AT,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect gaps in an agency's change feed that exceed the call lookback and may cause missed calls."""
    feed = _read_change_feed(spark, data_dir)
    job = FeedSilenceStream(
        spark, resolve_output_root(spark, output_dir), until, settings=settings
    )
    job.drain(feed)
    job.advance(feed, until)
    return job.silences()
