"""Ingestion jobs: conform the source tables to their schemas, validate calls and apply the change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.concurrency import run_concurrently
from callboard.functions.text import empty_as_null
from callboard.operators.profile import profile_columns
from callboard.operators.rows import union_by_name
from callboard.plans.calls import ACCEPTED, classify_call_versions
from callboard.plans.feed import (
    VERSION_KEYS,
    apply_versions,
    get_table_changes,
    get_rejected_changes,
    deduplicate_changes,
)
from callboard.run_log import logged
from callboard.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from callboard.sources.snapshots import VersionedTable
from callboard.sources.storage import exists, materialize, touch
from callboard.sources.tables import Sources, TableFolder, validate_schema

QUARANTINE_TABLE = "quarantine"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's schema columns with empty strings as null; raise if one is missing or has the wrong type."""
    validate_schema(table, df.schema, TABLE_SCHEMAS[table])
    return empty_as_null(df, TABLE_SCHEMAS[table].names)


def conform_sources(sources: Sources, target: TableFolder) -> DataFrame:
    """Write the four conformed tables and return a profile of each source column."""
    with logged("conforming the sources"):
        target.write_all(
            **{
                table: conform_to_schema(sources[table], table)
                for table in SOURCE_COLUMNS
            }
        )
    return union_by_name(
        profile_columns(sources[table].select(*columns)).select(
            F.lit(table).alias("src_table"), "*"
        )
        for table, columns in SOURCE_COLUMNS.items()
    )


def validate_calls(agency_event: DataFrame, target: TableFolder) -> DataFrame:
    """Write one accepted row per call, quarantine the rest, and return all rows with their ``verdict``."""
    with logged("validating the calls"):
        classified_df = materialize(classify_call_versions(agency_event))
        is_accepted = F.col("verdict") == ACCEPTED
        written_tables = target.write_all(
            accepted_calls=classified_df.where(is_accepted),
            quarantine=classified_df.where(~is_accepted),
        )
    return union_by_name(written_tables.values())


def apply_change_feed(
    sources: Sources, feed: DataFrame, target: TableFolder
) -> Sources:
    """Apply the change feed to replicas of the source tables in ``target`` and return the stored replicas.

    On the first run, each replica is seeded from its source and gains a ``change_id`` column. That
    column makes every step idempotent, so feeds may overlap and an interrupted run can be retried.
    Calls and locations are rewritten as a new table version. The two log tables are append-only.
    """

    def update_table(table: str) -> DataFrame:
        seed_df = conform_to_schema(sources[table], table).selectExpr(
            "*", "bigint(NULL) AS change_id"
        )
        if table not in VERSION_KEYS:
            return _append_new_changes(
                target,
                table,
                seed_df,
                empty_as_null(get_table_changes(feed, table), seed_df.columns),
            )
        replica = VersionedTable(target.spark, f"{target.root}/{table}", seed_df.schema)
        current_df = replica.current()
        return replica.replace(
            apply_versions(seed_df if current_df is None else current_df, feed, table)
        )

    with logged("applying the change feed"):
        update_actions = {
            table: partial(update_table, table) for table in SOURCE_COLUMNS
        }
        updated_tables = run_concurrently(
            target.spark, **update_actions, quarantine=partial(set_aside, feed, target)
        )
    return Sources(*(updated_tables[table] for table in SOURCE_COLUMNS))


def set_aside(feed: DataFrame, target: TableFolder) -> DataFrame:
    """Quarantine each invalid change once, with its rejection reason, and return the stored quarantine table."""
    rejected_changes = get_rejected_changes(feed)
    return _append_new_changes(
        target, QUARANTINE_TABLE, rejected_changes.where("false"), rejected_changes
    )


def _append_new_changes(
    target: TableFolder, table: str, seed_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Append the changes that are not already in the table, seeding a new table with ``seed_df``."""
    seed_marker_path = f"{target.root}/_seeded/{table}"
    if exists(target.spark, seed_marker_path):
        applied_changes = target.read_as(table, changes.schema).where(
            "change_id IS NOT NULL"
        )
        return target.append(table, deduplicate_changes(changes, applied_changes))
    written_df = target.write(table, union_by_name([seed_df, changes.distinct()]))
    touch(target.spark, seed_marker_path)
    return written_df
