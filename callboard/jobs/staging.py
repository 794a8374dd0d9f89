"""Staging tables that expose a poll's results to downstream consumers before they are merged."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.concurrency import map_concurrently
from callboard.functions.times import time_literal
from callboard.operators.rows import create_values_df, create_empty_df, union_by_name
from callboard.plans.collect import collect_calls, collect_comments, collect_unit_counts
from callboard.run_log import logged
from callboard.schemas import CALL_KEY, DISPATCH_KEY, LOCATED_CALL_COLUMNS, build_schema
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize
from callboard.sources.tables import Sources, TableFolder

STAGE_SCHEMAS = {
    "calls": build_schema(*LOCATED_CALL_COLUMNS),
    "comments": build_schema(*CALL_KEY, "comments"),
    "unit_counts": build_schema(*DISPATCH_KEY, "ad_ts", "unit_count"),
}

# Maps each stage to its collector and the source table it reads in addition to agency_event.
_COLLECTORS = {
    "calls": (collect_calls, "common_event"),
    "comments": (collect_comments, "evcom"),
    "unit_counts": (collect_unit_counts, "un_hi"),
}

StagedTables = dict[str, DataFrame]


@dataclass(frozen=True)
class StagingArea:
    """Persisted staging tables, one for each of a poll's three outputs."""

    folder: TableFolder
    settings: PollSettings = DEFAULT_SETTINGS

    def append(self, sources: Sources, poll_time: datetime) -> StagedTables:
        """Append the results of the poll at ``poll_time`` and return the persisted tables."""

        def append_stage(stage: str) -> DataFrame:
            collector, table_name = _COLLECTORS[stage]
            return self.folder.append(
                stage,
                collector(
                    sources.agency_event, sources[table_name], poll_time, self.settings
                ),
            )

        return map_concurrently(self.folder.spark, STAGE_SCHEMAS, append_stage)

    def reset(self) -> StagedTables:
        """Truncate the tables, keeping them readable with their schemas, and return the persisted tables."""
        return self.folder.write_all(
            **{
                stage: create_empty_df(self.folder.spark, schema)
                for stage, schema in STAGE_SCHEMAS.items()
            }
        )


def stage_polls(
    sources: Sources,
    staging_area: StagingArea,
    poll_times: Iterable[datetime],
    consumer: Callable[[datetime, StagedTables], None] | None = None,
) -> DataFrame:
    """Stage each poll's results in order, pass them to ``consumer``, then truncate the staging tables.

    Rows left over from an interrupted run are discarded first. Returns one row per poll and stage,
    with counts computed from the persisted tables.
    """
    staging_area.reset()
    metric_dfs = []
    for poll_time in poll_times:
        with logged(f"staging for the poll of {poll_time}"):
            staged_tables = staging_area.append(sources, poll_time)
            metric_dfs.append(
                _collect_stage_metrics(
                    staged_tables,
                    poll_time,
                    "count(*) AS staged_rows",
                    "count(DISTINCT eid) AS staged_events",
                )
            )
            if consumer:
                consumer(poll_time, staged_tables)
            metric_dfs.append(
                _collect_stage_metrics(
                    staging_area.reset(), poll_time, "count(*) AS rows_after_reset"
                )
            )
    metric_names = ("staged_rows", "staged_events", "rows_after_reset")
    sum_exprs = (F.zeroifnull(F.sum(metric)).alias(metric) for metric in metric_names)
    return union_by_name(metric_dfs).groupBy("poll_at", "stage").agg(*sum_exprs)


def _collect_stage_metrics(
    tables: StagedTables, poll_time: datetime, *agg_exprs: str
) -> DataFrame:
    """Compute metrics eagerly, before the tables change again. Every stage is included, even if empty."""
    staged_df = union_by_name(
        tables[stage].select("eid", F.lit(stage).alias("stage"))
        for stage in STAGE_SCHEMAS
    )
    metrics_df = materialize(staged_df.groupBy("stage").agg(*map(F.expr, agg_exprs)))
    return union_by_name(
        [metrics_df, create_values_df(staged_df.sparkSession, "stage", STAGE_SCHEMAS)]
    ).withColumn("poll_at", time_literal(poll_time))
