"""Incrementally load the change feed into the archive, writing only the affected day partitions.

New log rows are appended to their event's partition, as are rows that move because their event now has
an earlier date. A partition is rewritten only if rows move out of it, or if one of its calls or locations
gets a newer version. The new contents of those partitions and the moved rows are staged first, so an
interrupted load is completed by the next run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.concurrency import map_concurrently
from callboard.functions.text import empty_as_null
from callboard.functions.times import time_literal
from callboard.jobs.archive import (
    Archive,
    collect_partition_days,
    compute_event_days,
    in_day_partitions,
)
from callboard.jobs.ingest import set_aside
from callboard.operators.joins import (
    broadcast_if_small,
    join_on,
    measured_broadcasts_only,
    semi_join_large,
)
from callboard.operators.rows import (
    create_values_df,
    create_empty_df,
    union_by_name,
    drop_null_rows,
)
from callboard.plans.feed import (
    VERSION_KEYS,
    get_table_changes,
    get_keyed_changes,
    deduplicate_changes,
    upsert_versions,
)
from callboard.run_log import logged
from callboard.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS, build_schema
from callboard.sources.snapshots import VersionedTable
from callboard.sources.storage import materialize

# An ``is_final`` marker row flags a table's partition for overwrite, so that emptied partitions are staged too.
# A partition without a marker keeps its existing rows, and its staged rows are appended.
_PENDING_DAYS_SCHEMA = build_schema(
    *TABLE_SCHEMAS["change_feed"].names, "event_day", "is_final"
)
_DAY_CHANGED_SQL = "NOT old_day <=> new_day"


def load_changes(
    archive: Archive, feed: DataFrame, through: datetime, after: datetime = datetime.min
) -> list[date | None]:
    """Apply the changes visible in ``(after, through]`` to an existing archive and quarantine invalid ones.

    Applied rows keep their ``change_id``, so time ranges may overlap and an older version never overwrites
    a newer one. Returns the day partitions that these changes may have modified.
    """
    spark = archive.folder.spark
    staging_table = VersionedTable(
        spark, f"{archive.folder.root}/_pending_days", _PENDING_DAYS_SCHEMA
    )
    with logged(f"loading the archive through {through}"), measured_broadcasts_only(
        spark
    ):
        _rewrite_pending_days(archive, staging_table, is_resumed=True)
        is_in_range = (F.col("visible_at") > time_literal(after)) & (
            F.col("visible_at") <= time_literal(through)
        )
        changes = materialize(empty_as_null(feed.where(is_in_range)))
        if changes.isEmpty():
            return []
        changed_events = broadcast_if_small(
            materialize(_get_changed_events(archive, changes)),
            copies=len(SOURCE_COLUMNS),
        )
        affected_days = list(
            {
                None,
                *collect_partition_days(
                    changed_events.selectExpr(
                        "explode(array(old_day, new_day)) AS event_day"
                    )
                ),
            }
        )
        moved_from_days = collect_partition_days(
            changed_events.where(_DAY_CHANGED_SQL).selectExpr("old_day AS event_day")
        )
        rewrites = map_concurrently(
            spark,
            SOURCE_COLUMNS,
            lambda table: _build_partition_rewrites(
                archive, table, affected_days, moved_from_days, changed_events, changes
            ),
        )
        staging_table.replace(
            union_by_name(
                [create_empty_df(spark, _PENDING_DAYS_SCHEMA), *rewrites.values()]
            )
        )
        _rewrite_pending_days(archive, staging_table, is_resumed=False)
        log_tables = [table for table in SOURCE_COLUMNS if table not in VERSION_KEYS]
        map_concurrently(
            spark,
            log_tables,
            lambda table: _append_changes(
                archive, table, affected_days, changed_events, changes
            ),
        )
        set_aside(changes, archive.folder)
        return affected_days


def _get_changed_events(archive: Archive, changes: DataFrame) -> DataFrame:
    """Return each changed event's ``old_day`` and ``new_day``. A call's creation time is fixed, so days only move earlier."""
    event_ids = drop_null_rows(changes, ["eid"]).select("eid")
    incoming_days = materialize(
        compute_event_days(
            union_by_name([event_ids, get_keyed_changes(changes, "agency_event")])
        )
    )
    existing_days = compute_event_days(
        semi_join_large(archive.read().agency_event, incoming_days, ["eid"])
    ).toDF("eid", "old_day")
    return incoming_days.join(existing_days, "eid", "left").selectExpr(
        "eid", "old_day", "least(old_day, event_day) AS new_day"
    )


def _build_partition_rewrites(
    archive: Archive,
    table: str,
    affected_days: list[date | None],
    moved_from_days: list[date | None],
    changed_events: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Build the full new contents of the partitions that need an overwrite, plus the rows moving out of them.

    ``affected_days`` covers all partitions of ``changed_events``; ``moved_from_days`` covers those that events move out of.
    """
    existing_df = archive.with_change_ids(table)
    moved_df = join_on(
        existing_df.where(in_day_partitions(moved_from_days)),
        changed_events.where(_DAY_CHANGED_SQL),
        ["eid"],
    )
    dirty_days_df = moved_df.select("event_day")
    if table in VERSION_KEYS:
        key_columns = VERSION_KEYS[table]
        applied_changes = (
            existing_df.where(in_day_partitions(affected_days))
            .where("change_id IS NOT NULL")
            .selectExpr(*key_columns, "change_id AS applied")
        )
        versions = join_on(
            get_keyed_changes(changes, table), applied_changes, key_columns, "left"
        )
        newer_versions = materialize(
            versions.where("applied IS NULL OR change_id > applied").drop(
                "applied", "visible_at"
            )
        )
        dirty_days_df = dirty_days_df.union(
            join_on(newer_versions, changed_events, ["eid"]).select("new_day")
        )
    dirty_days = collect_partition_days(dirty_days_df)
    partition_df = existing_df.where(in_day_partitions(dirty_days))
    if table in VERSION_KEYS:
        partition_df = upsert_versions(partition_df, newer_versions, table)
    reassigned_df = join_on(partition_df, changed_events, ["eid"], "left").withColumn(
        "event_day", F.coalesce("new_day", "event_day")
    )
    day_strings_df = create_values_df(
        archive.folder.spark, "day", (day and day.isoformat() for day in dirty_days)
    )
    overwrite_markers = day_strings_df.selectExpr(
        "date(day) AS event_day", "true AS is_final"
    )
    return union_by_name([reassigned_df, overwrite_markers]).withColumn(
        "src_table", F.lit(table)
    )


def _rewrite_pending_days(
    archive: Archive, staging_table: VersionedTable, is_resumed: bool
) -> None:
    def rewrite_table(table: str) -> None:
        table_df = staged_df.where(F.col("src_table") == table)
        data_df = table_df.where("is_final IS NULL").select(
            *SOURCE_COLUMNS[table], "change_id", "event_day"
        )
        partitions = [
            partition
            for partition in pending_partitions
            if partition.src_table == table
        ]
        if overwrite_days := [
            partition.event_day
            for partition in partitions
            if partition.is_whole and partition.has_rows
        ]:
            archive.folder.replace_partitions(
                table, data_df.where(in_day_partitions(overwrite_days)), "event_day"
            )
        if append_days := [
            partition.event_day for partition in partitions if not partition.is_whole
        ]:
            moved_df = data_df.where(in_day_partitions(append_days))
            if is_resumed:
                # An event's only rows in its new partition are those that the interrupted load already moved.
                existing_df = archive.with_change_ids(table).where(
                    in_day_partitions(append_days)
                )
                moved_df = moved_df.exceptAll(
                    semi_join_large(existing_df, moved_df, ["eid"])
                )
            archive.folder.append_partitions(table, moved_df, "event_day")
        for empty_day in (
            partition.event_day for partition in partitions if not partition.has_rows
        ):
            archive.folder.replace_partition(
                table, data_df.drop("event_day").where("false"), "event_day", empty_day
            )

    staged_df = staging_table.current()
    if staged_df is not None and not staged_df.isEmpty():
        flag_exprs = F.expr("any(is_final IS NOT NULL) AS is_whole"), F.expr(
            "any(is_final IS NULL) AS has_rows"
        )
        pending_partitions = (
            staged_df.groupBy("src_table", "event_day").agg(*flag_exprs).collect()
        )
        map_concurrently(staging_table.spark, SOURCE_COLUMNS, rewrite_table)
        staging_table.replace(staged_df.where("false"))


def _append_changes(
    archive: Archive,
    table: str,
    affected_days: list[date | None],
    changed_events: DataFrame,
    changes: DataFrame,
) -> None:
    applied_changes = (
        archive.with_change_ids(table)
        .where(in_day_partitions(affected_days))
        .where("change_id IS NOT NULL")
    )
    dated_df = join_on(
        deduplicate_changes(get_table_changes(changes, table), applied_changes),
        changed_events,
        ["eid"],
        "left",
    )
    output_df = dated_df.selectExpr(
        *SOURCE_COLUMNS[table], "change_id", "new_day AS event_day"
    )
    archive.folder.append_partitions(table, output_df, "event_day")
