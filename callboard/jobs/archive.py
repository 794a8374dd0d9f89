"""A day-partitioned archive of the source tables, and the jobs that benefit from that layout.

The log tables have no column that a poll could filter on, because it needs every row of a recent
event regardless of when it was written. Partitioning all of an event's rows by the date of its
first call lets polls and backfills prune the other partitions.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.concurrency import map_concurrently
from callboard.functions.stamps import in_lookback, with_parsed_timestamps
from callboard.operators.joins import (
    broadcast_if_small,
    join_on,
    measured_broadcasts_only,
    anti_join,
)
from callboard.operators.merge import delete_where
from callboard.operators.rows import create_empty_df, union_by_name
from callboard.plans.records import build_call_records
from callboard.run_log import logged
from callboard.schemas import BOARD_COLUMNS, SOURCE_COLUMNS, build_schema
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import exists, materialize, touch
from callboard.sources.tables import Sources, TableFolder

DAILY_COUNTS_SCHEMA = build_schema(
    "src_table", "event_day", "row_count", "event_count", "open_calls"
)


@dataclass(frozen=True)
class Archive:
    """Raw copies of the four source tables, partitioned by ``event_day``.

    Rows whose event is unknown or has no parseable creation time go in the null partition.
    """

    folder: TableFolder

    def export(self, sources: Sources) -> Sources:
        """Overwrite the partitions that the sources cover and return the stored archive.

        Older partitions are preserved, as are null-partition rows that are no longer in the sources.
        """

        def write_table(table: str) -> None:
            is_rerun = exists(self.folder.spark, self.folder.path(table))
            # Write an all-null change_id so that loads can skip these files by their statistics when finding applied changes.
            df = union_by_name(
                [
                    sources[table],
                    create_empty_df(self.folder.spark, build_schema("change_id")),
                ]
            )
            if is_rerun:
                df = union_by_name([df, self._forgotten_rows(table, sources)])
            dated_df = join_on(df, event_days, ["eid"], "left").select(
                *df.columns, "event_day"
            )
            self.folder.replace_partitions(table, dated_df, "event_day")
            if is_rerun:
                self._withdraw_moved_events(table, event_days)

        with logged("archiving the sources"), measured_broadcasts_only(
            self.folder.spark
        ):
            event_days = broadcast_if_small(
                materialize(compute_event_days(sources.agency_event)),
                copies=len(SOURCE_COLUMNS),
            )
            map_concurrently(self.folder.spark, SOURCE_COLUMNS, write_table)
            touch(self.folder.spark, self._marker)
        return self.read()

    def is_exported(self) -> bool:
        """Return whether an export has completed."""
        return exists(self.folder.spark, self._marker)

    def with_change_ids(self, table: str) -> DataFrame:
        """Read a table including ``change_id``, which is set on rows that came from the change feed."""
        return self.folder.read_as(
            table, build_schema(*SOURCE_COLUMNS[table], "change_id", "event_day")
        )

    def read(self, days: Collection[date | None] | None = None) -> Sources:
        """Read the given day partitions, or all partitions by default."""
        tables = map(self._table, SOURCE_COLUMNS)
        return Sources(
            *(
                df if days is None else df.where(in_day_partitions(days))
                for df in tables
            )
        )

    def read_for_poll(
        self, as_of: datetime, settings: PollSettings = DEFAULT_SETTINGS
    ) -> Sources:
        """Read only the partitions with a call in the poll's lookback windows; the poll's result is unaffected."""
        recent_calls = self._table("agency_event").where(
            in_lookback("ad_ts", as_of, settings.longest_lookback)
        )
        return self.read(collect_partition_days(recent_calls))

    def read_for_backfill(self, day: date) -> Sources:
        """Read only the calls created on ``day`` and the partitions of their events, which may have started earlier."""
        is_created_on_day = F.col("ad_ts").startswith(day.isoformat().replace("-", ""))
        sources = self.read(
            collect_partition_days(self._table("agency_event").where(is_created_on_day))
        )
        return replace(
            sources, agency_event=sources.agency_event.where(is_created_on_day)
        )

    @property
    def _marker(self) -> str:
        return f"{self.folder.root}/_exported"

    def _table(self, table: str) -> DataFrame:
        return self.with_change_ids(table).drop("change_id")

    def _forgotten_rows(self, table: str, sources: Sources) -> DataFrame:
        """Return null-partition rows missing from the source, matched on ``eid``, or on the full row if it is null."""
        undated_df = (
            self.with_change_ids(table)
            .where(in_day_partitions([None]))
            .drop("event_day")
        )
        source_df = sources[table]
        join_key = F.struct(
            "eid",
            F.when(F.isnull("eid"), F.struct(*SOURCE_COLUMNS[table])).alias("row"),
        )
        missing_df = anti_join(
            undated_df.withColumn("content", join_key),
            source_df.select(join_key.alias("content")),
            ["content"],
        )
        return materialize(missing_df.drop("content"))

    def _withdraw_moved_events(self, table: str, event_days: DataFrame) -> None:
        """Remove events whose date was corrected from any old partitions that the export did not overwrite."""
        expected_days = event_days.selectExpr("eid", "struct(event_day) AS correct")
        joined_df = join_on(self.with_change_ids(table), expected_days, ["eid"], "left")
        has_moved = F.expr(
            "correct IS NOT NULL AND NOT event_day <=> correct.event_day"
        )
        for day in collect_partition_days(joined_df.where(has_moved)):
            remaining_df = joined_df.where(
                in_day_partitions([day]) & ~has_moved
            ).select(*SOURCE_COLUMNS[table], "change_id")
            self.folder.replace_partition(
                table, materialize(remaining_df), "event_day", day
            )


def compute_event_days(calls: DataFrame) -> DataFrame:
    """Compute each event's ``event_day``: the date of its earliest parseable creation time, or null if none."""
    parsed_df = with_parsed_timestamps(calls.select("eid", "ad_ts"), created_at="ad_ts")
    return parsed_df.groupBy("eid").agg(F.expr("date(min(created_at)) AS event_day"))


def in_day_partitions(days: Collection[date | None]) -> Column:
    """Build a partition filter for the given days; ``None`` selects the null partition."""
    matches_day = F.col("event_day").isin(
        [F.expr(f"DATE '{day}'") for day in days if day is not None]
    )
    return matches_day | F.isnull("event_day") if None in days else matches_day


def collect_partition_days(df: DataFrame) -> list[date | None]:
    """Collect the distinct ``event_day`` values. The result size is bounded by the number of partitions."""
    return [row.event_day for row in df.select("event_day").distinct().collect()]


def compute_daily_counts(archived_sources: Sources) -> DataFrame:
    """Count rows, distinct events and open calls (``agency_event`` only) per table and day."""
    is_open = F.expr(
        "if(src_table = 'agency_event', int(nullif(xdts, '') IS NULL), NULL)"
    )
    combined_df = union_by_name(
        archived_sources[table].withColumn("src_table", F.lit(table))
        for table in SOURCE_COLUMNS
    )
    return combined_df.groupBy("src_table", "event_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("eid").alias("event_count"),
        F.sum(is_open).alias("open_calls"),
    )


def refresh_daily_counts(
    archive: Archive, counts: DataFrame, days: Collection[date | None]
) -> DataFrame:
    """Incrementally update ``counts`` from :func:`compute_daily_counts`, assuming only the given days have changed."""
    return union_by_name(
        [
            delete_where(counts, in_day_partitions(days)),
            compute_daily_counts(archive.read(days)),
        ]
    )


def backfill_call_records(
    sources: Sources, target: TableFolder, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write full call records, overwriting the affected ``created_on`` partitions, and return the stored table."""
    with logged("backfilling call records"):
        records = build_call_records(sources, settings).selectExpr(
            *BOARD_COLUMNS, "date(created_at) AS created_on"
        )
        return target.replace_partitions("call_records", records, "created_on")
