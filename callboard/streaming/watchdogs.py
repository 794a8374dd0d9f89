"""Detect missing activity: calls with no unit arrival and gaps in an agency's change feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.concurrency import run_concurrently
from callboard.functions.stamps import with_parsed_timestamps
from callboard.functions.text import empty_as_null
from callboard.functions.times import (
    ceil_to,
    interval,
    timestamp_to_seconds,
    time_literal,
)
from callboard.operators.joins import join_on, semi_join_large
from callboard.operators.rows import top_n_per_key, union_by_name, drop_null_rows
from callboard.schemas import CALL_KEY, build_schema
from callboard.sources.storage import materialize
from callboard.streaming.base import Step, SteppedJob

# The join key omits the agency because an arrival recorded under any agency answers the call.
_ARRIVAL_JOIN_KEY = ("eid", "num_1")


@dataclass(frozen=True)
class UnansweredCallStream(SteppedJob):
    """Report calls that are still open, with no arrival from any agency, when their unit lookback expires.

    An arrival can precede its call by any amount of time, so due calls are matched against the full arrival history.

    Attributes:
        created_after: Earlier calls are skipped, since their arrivals may predate the stream.
        until: Calls with a later deadline are skipped.
    """

    tables = {
        "unanswered_calls": build_schema(*CALL_KEY, "ag_id", "tycod", "deadline_at"),
        "waiting_calls": build_schema(
            *CALL_KEY, "ag_id", "tycod", "xdts", "change_id", "deadline_at"
        ),
        "arrivals": build_schema(*_ARRIVAL_JOIN_KEY, "visible_at"),
    }
    states = ("waiting_calls",)

    created_after: datetime
    until: datetime = datetime.max

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_arrival = (F.col("src_table") == "un_hi") & (
            F.col("unit_status") == self.settings.arrival_status
        )
        columns = (
            "change_id",
            "visible_at",
            "src_table",
            *CALL_KEY,
            "ag_id",
            "tycod",
            "xdts",
            "is_arrival",
        )
        return empty_as_null(stream.withColumn("is_arrival", is_arrival), columns)

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        results = run_concurrently(
            self.spark,
            calls=lambda: materialize(self._current_versions(step, batch_df)),
            arrivals=lambda: self.write_table(
                step, "arrivals", _get_first_arrivals(batch_df.where("is_arrival"))
            ),
        )
        due_calls = (
            results["calls"].where(step.has_passed("deadline_at")).where("xdts IS NULL")
        )
        arrivals = union_by_name(
            [
                self.look_up(["arrivals"], step, due_calls)["arrivals"],
                results["arrivals"],
            ]
        )
        joined_df = join_on(
            due_calls,
            _get_first_arrivals(
                semi_join_large(arrivals, due_calls, _ARRIVAL_JOIN_KEY)
            ),
            _ARRIVAL_JOIN_KEY,
            "left",
        )
        self.write(
            step,
            unanswered_calls=joined_df.where(
                "visible_at IS NULL OR visible_at > deadline_at"
            ),
            waiting_calls=results["calls"].where(~step.has_passed("deadline_at")),
        )

    def unanswered_calls(self) -> DataFrame:
        """Return all unanswered calls reported so far."""
        return self.appended("unanswered_calls")

    def _current_versions(self, step: Step, batch_df: DataFrame) -> DataFrame:
        """Return the latest on-time version of each call that has not been evaluated yet."""
        versions = (
            with_parsed_timestamps(
                drop_null_rows(batch_df.where("src_table = 'agency_event'"), CALL_KEY),
                created_at="ad_ts",
            )
            .where(F.col("created_at") > time_literal(self.created_after))
            .withColumn(
                "deadline_at",
                F.col("created_at") + interval(self.settings.unit_lookback),
            )
            .where(
                F.col("deadline_at").between(
                    F.col("visible_at"), time_literal(self.until)
                )
            )
            .where(step.was_open("deadline_at"))
            .select(*self.tables["waiting_calls"].names)
        )
        return top_n_per_key(
            union_by_name([self.state("waiting_calls", step), versions]),
            CALL_KEY,
            [F.desc("change_id")],
        )


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_ARRIVAL_JOIN_KEY).agg(
        F.min("visible_at").alias("visible_at")
    )


@dataclass(frozen=True)
class FeedSilenceStream(SteppedJob):
    """Detect gaps in an agency's change feed that exceed the call lookback, up to ``until``.

    The state holds each agency's last-seen timestamp. Such a gap cannot fit inside a time bucket of one
    lookback, so rows are pre-aggregated to the first and last timestamp per agency and bucket.
    """

    tables = {
        "silences": build_schema("ag_id", "silent_from", "resumed_at", "is_final"),
        "last_heard": build_schema("ag_id", "visible_at"),
    }
    states = ("last_heard",)

    until: datetime = datetime.max

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("ag_id", "visible_at")

    def run_step(self, step: Step, batch_df: DataFrame) -> None:
        max_gap = self.settings.call_lookback
        changes = batch_df.where("ag_id != ''").where(step.was_open("visible_at"))
        changes = union_by_name(
            [
                self.state("last_heard", step),
                changes.where(F.col("visible_at") <= time_literal(self.until)),
            ]
        )
        time_buckets = changes.groupBy(
            "ag_id", ceil_to(timestamp_to_seconds("visible_at"), max_gap)
        ).agg(
            F.min("visible_at").alias("first_heard"),
            F.max("visible_at").alias("silent_from"),
        )
        next_change_at = F.lead("first_heard").over(
            Window.partitionBy("ag_id").orderBy("first_heard")
        )
        gap_end = F.coalesce("resumed_at", time_literal(min(step.through, self.until)))
        exceeds_max_gap = gap_end > F.col("silent_from") + interval(max_gap)
        gaps = time_buckets.withColumn("resumed_at", next_change_at).where(
            exceeds_max_gap
        )
        self.write(
            step,
            silences=gaps.withColumn("is_final", F.isnotnull("resumed_at")),
            last_heard=changes.groupBy("ag_id").agg(
                F.max("visible_at").alias("visible_at")
            ),
        )

    def silences(self) -> DataFrame:
        """Return all feed gaps detected so far; ``resumed_at`` is null while a gap is ongoing."""
        return self.current("silences")
