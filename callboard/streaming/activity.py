"""Maintain running narratives and unit counts for calls that are also ingested from the change feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import with_parsed_timestamps
from callboard.functions.times import SECOND, interval, timestamp_to_seconds
from callboard.operators.joins import join_on, semi_join_large
from callboard.operators.narratives import (
    collect_ordered_lines,
    truncate_lines_as_of,
    narrative,
)
from callboard.operators.ranges import within_ranges_of
from callboard.operators.rows import top_n_per_key, union_by_name
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import (
    get_arrival_records,
    get_first_arrivals,
    get_usable_lines_for_events,
    with_unit_count_at_deadline,
)
from callboard.schemas import CALL_KEY, DISPATCH_KEY, build_schema
from callboard.sources.storage import materialize
from callboard.streaming.base import Step
from callboard.streaming.landing import FeedLanding, without_unusable_log_rows


@dataclass(frozen=True)
class CallActivityStream(FeedLanding):
    """Maintain a narrative and an arrived-unit count per call, from the stored tables and the change feed.

    A call accepts new versions and arrivals until its unit lookback expires, and comment lines until its call
    lookback expires. The state holds the calls that still accept either. Log rows are looked up by event, so
    rows that precede the call are included, and a reassigned call is counted under its new agency.
    """

    tables = {
        **FeedLanding.tables,
        "activity": build_schema(
            *CALL_KEY, "ag_id", "line_count", "comments", "unit_count", "is_final"
        ),
        "open_calls": build_schema(*CALL_KEY, "ag_id", "change_id"),
    }
    states = ("open_calls",)

    agency_event: DataFrame
    evcom: DataFrame
    un_hi: DataFrame

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        landed_tables = self.land(
            step, without_unusable_log_rows(batch_df, self.settings)
        )
        calls = materialize(self._open_calls(step, landed_tables["agency_event"]))
        changes = self.rows_of_events(step, landed_tables, calls)
        in_eid_ranges = within_ranges_of(calls, "eid")
        narratives = self._narratives(
            calls, union_by_name([self.evcom, changes["evcom"]]).where(in_eid_ranges)
        )
        unit_counts = self._with_unit_counts(
            calls, union_by_name([self.un_hi, changes["un_hi"]]).where(in_eid_ranges)
        )
        activity = join_on(
            unit_counts, narratives, ["eid", "last_second"], "left"
        ).fillna({"line_count": 0})
        is_final = step.has_passed("last_deadline")
        self.write(
            step,
            activity=activity.withColumn("is_final", is_final),
            open_calls=calls.where(~is_final),
        )

    def activity(self) -> DataFrame:
        """Return the current line count, narrative and arrived-unit count of every call, open or closed."""
        return self.current("activity")

    def _open_calls(self, step: Step, changes: DataFrame) -> DataFrame:
        """Return the latest on-time version of each call that had not expired at the start of the step."""
        existing_calls = self.state("open_calls", step)
        if step.commit.number == 1:
            existing_calls = accepted_calls(self.agency_event, "ag_id").drop(
                "created_at"
            )
        versions = with_parsed_timestamps(
            union_by_name([existing_calls, changes]), created_at="ad_ts"
        ).select(
            *self.tables["open_calls"].names,
            "visible_at",
            (
                timestamp_to_seconds("created_at")
                + self.settings.call_lookback // SECOND
            ).alias("last_second"),
            (F.col("created_at") + interval(self.settings.unit_lookback)).alias(
                "deadline_at"
            ),
            (F.col("created_at") + interval(self.settings.longest_lookback)).alias(
                "last_deadline"
            ),
        )
        on_time_versions = versions.where(
            "visible_at IS NULL OR visible_at <= deadline_at"
        ).drop("visible_at")
        return top_n_per_key(
            on_time_versions.where(step.was_open("last_deadline")),
            CALL_KEY,
            [F.desc_nulls_last("change_id")],
        )

    def _narratives(self, calls: DataFrame, evcom: DataFrame) -> DataFrame:
        narrative_format = self.settings.narrative
        lines = get_usable_lines_for_events(evcom, calls, self.settings, exact=False)
        lines = lines.withColumns(
            {"line_count": F.lit(1), "last_second": timestamp_to_seconds("visible_at")}
        )
        truncated_lines = truncate_lines_as_of(
            lines,
            calls,
            ["eid"],
            "last_second",
            narrative_format,
            totals=["line_count"],
        )
        return truncated_lines.groupBy("eid", "last_second").agg(
            F.sum("line_count").alias("line_count"),
            narrative(collect_ordered_lines(narrative_format), narrative_format).alias(
                "comments"
            ),
        )

    def _with_unit_counts(self, calls: DataFrame, un_hi: DataFrame) -> DataFrame:
        first_arrivals = get_first_arrivals(
            semi_join_large(
                get_arrival_records(un_hi, self.settings), calls, DISPATCH_KEY
            )
        )
        return with_unit_count_at_deadline(calls, materialize(first_arrivals))
