"""Join calls to their locations when both arrive on the change feed, in either order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import format_stamp
from callboard.functions.text import empty_as_null
from callboard.functions.times import MICROSECOND, interval, timestamp_to_microseconds
from callboard.operators.rows import union_by_name
from callboard.operators.timeline import add_max_in_range
from callboard.schemas import CALL_KEY, LOCATION_COLUMNS, build_schema
from callboard.sources.storage import materialize
from callboard.streaming.base import Step, SteppedJob

_CHANGE_COLUMNS = ("change_id", "visible_at", "src_table", *CALL_KEY, *LOCATION_COLUMNS)


@dataclass(frozen=True)
class LocatedCallStream(SteppedJob):
    """Join each recent call change to the latest location visible within one lookback before or after it.

    A call change is buffered for one lookback and then appended, with or without a location. A location
    stays in state for two lookbacks, the longest that a buffered or future call change can need it.
    """

    tables = {
        "located_calls": build_schema(
            "change_id", *CALL_KEY, "location_change_id", *LOCATION_COLUMNS
        ),
        "pending_changes": build_schema(*_CHANGE_COLUMNS, "deadline_at"),
    }
    states = ("pending_changes",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        lookback = interval(self.settings.call_lookback)
        visible_at = F.col("visible_at")
        is_recent_call = F.expr("src_table = 'agency_event'") & (
            F.col("ad_ts") > format_stamp(visible_at - lookback)
        )
        is_location = F.expr("src_table = 'common_event' AND eid IS NOT NULL")
        # All other rows get a null deadline and only advance event time.
        ttl_multiplier = F.when(is_location, 2).when(is_recent_call, 1)
        return empty_as_null(stream, _CHANGE_COLUMNS).withColumn(
            "deadline_at", visible_at + lookback * ttl_multiplier
        )

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        pending_changes = self.state("pending_changes", step)
        changes = materialize(
            union_by_name(
                [pending_changes, batch_df.where(step.was_open("deadline_at"))]
            ).distinct()
        )
        due_calls = changes.where("src_table = 'agency_event'").where(
            step.has_passed("deadline_at")
        )
        visible_at_micros = timestamp_to_microseconds("visible_at").alias("tick")
        location = F.struct(
            F.col("change_id").alias("location_change_id"), *LOCATION_COLUMNS
        ).alias("location")
        located_calls = add_max_in_range(
            due_calls.select("change_id", *CALL_KEY, visible_at_micros),
            changes.where("src_table = 'common_event'").select(
                "eid", visible_at_micros, location
            ),
            ["eid"],
            "tick",
            "location",
            reach=self.settings.call_lookback // MICROSECOND,
        )
        self.write(
            step,
            located_calls=located_calls.select("change_id", *CALL_KEY, "location.*"),
            pending_changes=changes.where(~step.has_passed("deadline_at")),
        )

    def finish(self, stream: DataFrame) -> None:
        """Flush the remaining buffered call changes at the end of the stream."""
        self.advance(
            stream,
            self.last_commit().through + MICROSECOND + self.settings.call_lookback,
        )

    def located_calls(self) -> DataFrame:
        """Return all call changes emitted so far, with their locations where matched."""
        return self.appended("located_calls")
