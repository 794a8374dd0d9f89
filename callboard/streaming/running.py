"""Running narratives, counts and alerts for existing calls, from the ``evcom`` and ``un_hi`` log streams.

A row counts toward a call if it is visible by the call's *deadline*: its creation time plus the lookback.
State is kept only for calls whose deadline has not passed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.alerts.triggers import unit_thresholds, with_watchers
from callboard.functions.stamps import to_stamp
from callboard.functions.times import (
    saturating_subtract,
    interval,
    timestamp_to_seconds,
    seconds_to_timestamp,
)
from callboard.operators.joins import join_on
from callboard.operators.narratives import (
    collect_ordered_lines,
    truncate_lines_as_of,
    narrative,
)
from callboard.operators.ordered import OrderedGroupScanner, sum_before
from callboard.operators.rows import union_by_name, drop_null_rows
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import (
    get_arrival_records,
    usable_lines,
    with_unit_count_at_deadline,
)
from callboard.schemas import CALL_KEY, DISPATCH_KEY, build_schema
from callboard.sources.storage import materialize
from callboard.streaming.base import Step, SteppedJob

_ARRIVED_UNITS_SCHEMA = build_schema(
    *DISPATCH_KEY, "unid", "visible_at", "last_deadline"
)


def _resolve_table(table: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


@dataclass(frozen=True)
class _CallLookupJob(SteppedJob):
    """Base job that joins a stream to the calls table, given as a DataFrame or a function that reloads it each step."""

    agency_event: DataFrame | Callable[[], DataFrame]

    def open_calls(
        self, step: Step, lookback: timedelta, *extra_columns: str
    ) -> DataFrame:
        """Return accepted calls that had not expired at the start of the step, filtering out older ones at the scan."""
        recent_calls = _resolve_table(self.agency_event).where(
            F.col("ad_ts") >= to_stamp(saturating_subtract(step.since, lookback))
        )
        deadline = (F.col("created_at") + interval(lookback)).alias("deadline_at")
        calls = accepted_calls(recent_calls, *extra_columns).select(
            *CALL_KEY, *extra_columns, deadline
        )
        return materialize(calls.where(step.was_open("deadline_at")))


@dataclass(frozen=True)
class CommentStream(_CallLookupJob):
    """Maintain a running narrative per call from the ``evcom`` stream.

    The state holds the comment lines per event and deadline, truncated to those needed for one narrative.
    """

    tables = {
        "narratives": build_schema(*CALL_KEY, "line_count", "comments", "is_final"),
        "leading_lines": build_schema(
            "eid", "deadline_at", "cdts", "lin_grp", "lin_ord", "comm", "line_count"
        ),
    }
    states = ("leading_lines",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        narrative_format = self.settings.narrative
        group_keys = ["eid", "deadline_at"]
        is_final = step.has_passed("deadline_at")
        calls = self.open_calls(step, self.settings.call_lookback)
        grouped_lines = self._leading_lines(step, batch_df, calls).groupBy(*group_keys)
        narratives = materialize(
            grouped_lines.agg(
                F.sum("line_count").alias("line_count"),
                narrative(
                    collect_ordered_lines(narrative_format), narrative_format
                ).alias("comments"),
                F.collect_list(
                    F.when(~is_final, F.struct(*narrative_format.columns, "line_count"))
                ).alias("state"),
            )
        )
        self.write(
            step,
            narratives=join_on(calls, narratives, group_keys).withColumn(
                "is_final", is_final
            ),
            leading_lines=narratives.selectExpr(*group_keys, "inline(state)"),
        )

    def narratives(self) -> DataFrame:
        """Return the stored narrative and line count of every call with at least one comment line."""
        return self.current("narratives")

    def _leading_lines(
        self, step: Step, batch_df: DataFrame, calls: DataFrame
    ) -> DataFrame:
        """Merge the batch's on-time lines with the lines in state and truncate the result."""
        lines = usable_lines(batch_df, self.settings).withColumn("line_count", F.lit(1))
        truncated_lines = truncate_lines_as_of(
            lines.withColumn("second", timestamp_to_seconds("visible_at")),
            calls.withColumn("second", timestamp_to_seconds("deadline_at")),
            ["eid"],
            "second",
            self.settings.narrative,
            totals=["line_count"],
            earlier=self.state("leading_lines", step).withColumn(
                "second", timestamp_to_seconds("deadline_at")
            ),
        )
        return truncated_lines.withColumn(
            "deadline_at", seconds_to_timestamp(F.col("second"))
        )


@dataclass(frozen=True)
class _ArrivalsJob(_CallLookupJob):
    """Base job whose state holds the units that have arrived at open calls, one row per unit."""

    states = ("arrived_units",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*DISPATCH_KEY, "unid", "unit_status", "visible_at")

    def arrived_units(
        self, step: Step, batch_df: DataFrame, calls: DataFrame
    ) -> DataFrame:
        """Return each unit's first on-time arrival at a call, with ``is_new`` and ``last_deadline`` columns."""
        existing_units = self.state("arrived_units", step).selectExpr(
            "*", "false AS is_new"
        )
        units = (
            union_by_name(
                [
                    existing_units,
                    get_arrival_records(batch_df, self.settings).selectExpr(
                        "*", "true AS is_new"
                    ),
                ]
            )
            .groupBy(*DISPATCH_KEY, "unid")
            .agg(
                F.min("visible_at").alias("visible_at"),
                F.bool_and("is_new").alias("is_new"),
            )
        )
        deadlines = calls.groupBy(*DISPATCH_KEY).agg(
            F.max("deadline_at").alias("last_deadline")
        )
        return materialize(
            join_on(units, deadlines, DISPATCH_KEY).where("visible_at <= last_deadline")
        )


@dataclass(frozen=True)
class UnitCountStream(_ArrivalsJob):
    """Maintain a running count of distinct arrived units per call from the ``un_hi`` stream."""

    tables = {
        "unit_counts": build_schema(*CALL_KEY, "ag_id", "unit_count", "is_final"),
        "arrived_units": _ARRIVED_UNITS_SCHEMA,
    }

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        calls = self.open_calls(step, self.settings.unit_lookback, "ag_id")
        units = self.arrived_units(step, batch_df, calls)
        counts = drop_null_rows(
            with_unit_count_at_deadline(calls, units), ["unit_count"]
        )
        self.write(
            step,
            unit_counts=counts.withColumn("is_final", step.has_passed("deadline_at")),
            arrived_units=units.where(~step.has_passed("last_deadline")),
        )

    def unit_counts(self) -> DataFrame:
        """Return the stored unit count of every call that has an arrival record."""
        return self.current("unit_counts")


@dataclass(frozen=True)
class UnitAlertStream(_ArrivalsJob):
    """Fire each arrived-units trigger once per call, when an arrival brings the count to its threshold."""

    tables = {
        "outbox": build_schema("trigger_id", *CALL_KEY, "fired_at"),
        "arrived_units": _ARRIVED_UNITS_SCHEMA,
    }

    alert_trigger: DataFrame | Callable[[], DataFrame]

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        calls = self.open_calls(step, self.settings.unit_lookback, "ag_id")
        units = self.arrived_units(step, batch_df.where("unid != ''"), calls)
        scanner = OrderedGroupScanner.split(
            units, DISPATCH_KEY, ["is_new", "visible_at", "unid"]
        )
        new_arrivals = scanner.with_running(
            units_before=sum_before(F.lit(1))
        ).rows.where("is_new")
        running_counts = new_arrivals.selectExpr(
            *DISPATCH_KEY, "visible_at AS fired_at", "units_before + 1 AS unit_count"
        )
        thresholds = unit_thresholds(_resolve_table(self.alert_trigger))
        alerts = join_on(
            with_watchers(running_counts), thresholds, ["watched", "unit_count"]
        )
        self.write(
            step,
            outbox=join_on(alerts, calls, DISPATCH_KEY).where(
                "fired_at <= deadline_at"
            ),
            arrived_units=units.where(~step.has_passed("last_deadline")),
        )

    def outbox(self) -> DataFrame:
        """Return all alerts fired so far."""
        return self.appended("outbox")
