"""Running aggregates over ordered groups of any size.

A plain window sorts an entire group in one task, which works for all but the few large groups.
Those are range-partitioned into *blocks* by their sort order. The window is computed per block and
then combined with the totals of the group's preceding (or following) blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.operators.rows import asc_nulls_last, union_by_name
from callboard.operators.skew import build_large_group_predicate
from callboard.sources.storage import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows of a group that strictly precede, or follow, the current row.

    ``combine`` merges two partial aggregates, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression. Lookahead reverses the sort, since an expanding frame needs only one pass."""
        direction = F.desc_nulls_first if self.looks_ahead else F.asc_nulls_last
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def delayed(self, partition_by: Sequence[str], tick_col: str, delay: int) -> Column:
        """Aggregate rows whose integer tick is at most the current tick plus ``delay``, or above that for lookahead."""
        direction, frame_end = (
            (F.desc, -delay - 1) if self.looks_ahead else (F.asc, delay)
        )
        window = Window.partitionBy(*partition_by).orderBy(direction(tick_col))
        return self.aggregate(self.value).over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def sum_after(value: Column) -> RunningAggregate:
    """Build a running sum over the following rows, which is 0 if there are none."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def max_after(value: Column) -> RunningAggregate:
    """Build a running maximum over the following rows."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=True)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroupScanner:
    """Computes running aggregates over rows grouped by ``keys`` and sorted by ``order``, ascending with nulls last.

    Attributes:
        whole: The rows of groups small enough for a single task.
        blocks: The rows of large groups with their ``_block`` ID, or ``None`` if there are no large groups.
    """

    whole: DataFrame
    blocks: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroupScanner:
        """Count the rows per group and range-partition the large groups into blocks.

        ``df`` is read more than once. ``sized_by`` is a cheaper table to count instead, such as the
        one that ``df`` was filtered from; it affects only the plan, never the result.
        """
        is_large = build_large_group_predicate(
            df if sized_by is None else sized_by, keys
        )
        if is_large is None:
            return cls(df, None, keys, order_by)
        # Break ties by input partition ID, so that long runs of equal rows also span several blocks.
        large_groups = df.where(is_large).withColumn("_block", F.spark_partition_id())
        partitioned = large_groups.repartitionByRange(
            *keys, *asc_nulls_last(order_by), "_block"
        )
        # Range boundaries are sampled, so checkpoint to keep them consistent across downstream steps.
        return cls(
            df.where(~is_large),
            materialize(partitioned.withColumn("_block", F.spark_partition_id())),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return (
            self.whole
            if self.blocks is None
            else union_by_name([self.whole, self.blocks.drop("_block")])
        )

    def where(self, condition: Column | str) -> OrderedGroupScanner:
        """Filter the rows by ``condition``."""
        blocks = None if self.blocks is None else self.blocks.where(condition)
        return replace(self, whole=self.whole.where(condition), blocks=blocks)

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroupScanner:
        """Add one column per running aggregate."""
        small_groups = self.whole.withColumns(
            {
                name: agg.combine(agg.over(self.keys, self.order), F.lit(None))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self,
            whole=small_groups,
            blocks=None if self.blocks is None else self._across_blocks(aggregates),
        )

    def _across_blocks(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        block_keys = ["_group", "_block"]
        df = self.blocks.withColumn("_group", F.struct(*self.keys))
        totals = df.groupBy(*block_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_cols = (
            replace(agg, value=F.col(name)).over(["_group"], ["_block"]).alias(name)
            for name, agg in aggregates.items()
        )
        # Safe to broadcast: one row per large group plus one per shuffle partition, regardless of data size.
        carries = F.broadcast(
            totals.select(*block_keys, F.struct(*carry_cols).alias("_carry"))
        )
        combined_cols = {
            name: agg.combine(agg.over(block_keys, self.order), F.col(f"_carry.{name}"))
            for name, agg in aggregates.items()
        }
        return (
            df.join(carries, block_keys)
            .withColumns(combined_cols)
            .drop("_group", "_carry")
        )
