"""Count new calls per service zone in sliding windows to detect surges in call volume."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import with_parsed_timestamps
from callboard.functions.times import SECOND, as_instant, as_wall_clock, interval
from callboard.operators.rows import create_empty_df
from callboard.plans.feed import get_keyed_changes
from callboard.schemas import CALL_KEY, build_schema
from callboard.sources.storage import exists
from callboard.streaming.base import StreamJob

_WINDOW_COUNTS_SCHEMA = build_schema("window_end", "esz", "call_count", "event_count")

# Streaming deduplication has no map-side combine, so to limit skew a call's changes are first
# deduplicated within this many salt buckets.
_SALT_BUCKETS = 64


@dataclass(frozen=True)
class CallWindowStream(StreamJob):
    """Count distinct calls and events per zone, in windows one lookback long that slide by the poll interval.

    Only changes visible within one lookback of their call's creation are counted. This bounds how
    late a creation time can arrive, so the watermark evicts state without dropping data.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        lookback = self.settings.call_lookback
        window_duration, slide_duration = (
            f"{duration // SECOND} seconds"
            for duration in (lookback, self.settings.interval)
        )
        created_at = F.col("created_at")
        calls = (
            with_parsed_timestamps(
                get_keyed_changes(stream, "agency_event").where("esz IS NOT NULL"),
                created_at="ad_ts",
            )
            .where(
                F.col("visible_at").between(created_at, created_at + interval(lookback))
            )
            .withColumn("instant", as_instant("created_at"))
            .withWatermark("instant", f"{lookback // SECOND + 1} seconds")
            .withColumn("share", F.pmod(F.spark_partition_id(), _SALT_BUCKETS))
            .dropDuplicates([*CALL_KEY, "esz", "instant", "share"])
            .select(
                F.window("instant", window_duration, slide_duration), "esz", *CALL_KEY
            )
        )
        # Structured Streaming does not support distinct aggregates. Explode each change into a row for
        # its call and a row with a null call for its event, then deduplicate before counting.
        exploded_df = calls.selectExpr(
            "window", "esz", "eid", "explode(array(struct(num_1, ad_ts), NULL)) AS call"
        )
        counts = (
            exploded_df.dropDuplicates()
            .groupBy("window", "esz")
            .agg(
                F.expr("count(call) AS call_count"),
                F.expr("count_if(call IS NULL) AS event_count"),
            )
        )
        return counts.withColumn("window_end", as_wall_clock("window.end")).select(
            *_WINDOW_COUNTS_SCHEMA.names
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{self._table}/batch_id={batch_id}")

    def window_counts(self) -> DataFrame:
        """Return the latest counts per window. Batches store only updated counts, which never decrease."""
        if not exists(self.spark, self._table):
            return create_empty_df(self.spark, _WINDOW_COUNTS_SCHEMA)
        updates = self.spark.read.schema(_WINDOW_COUNTS_SCHEMA).parquet(self._table)
        return updates.groupBy("window_end", "esz").agg(
            F.max("call_count").alias("call_count"),
            F.max("event_count").alias("event_count"),
        )

    @property
    def _table(self) -> str:
        return f"{self.root}/window_counts"
