"""As-of and time-range lookups that avoid a many-to-many join within each key.

Each *probe* row queries the *lookup* rows with the same key relative to its own time. Both inputs are
unioned into one timeline per key, where a running aggregate computes all results in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.ordered import (
    OrderedGroupScanner,
    RunningAggregate,
    max_after,
    max_before,
)
from callboard.operators.rows import union_by_name, drop_null_rows
from callboard.operators.skew import build_large_group_predicate
from callboard.sources.storage import materialize


def add_as_of_aggregates(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sized_by: DataFrame | None = None,
    delays: Sequence[int] | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to each probe row over its key's lookup rows, either up to or after its ``time_col``.

    Large groups are split into blocks; see :class:`OrderedGroupScanner`, which also documents ``sized_by``.
    A probe row with a null key matches no lookup rows.

    With ``delays``, each probe row produces one row per ``delay``, evaluated at ``time_col + delay``.
    ``time_col`` must then be ``bigint``, and non-null in ``probe_df``.
    """
    value_cols = {f"_{name}": agg.value for name, agg in aggregates.items()}
    lookup_df = (
        drop_null_rows(lookup_df, [*keys, time_col])
        .withColumns(value_cols)
        .select(*keys, time_col, *value_cols)
    )
    timeline = union_by_name(
        [
            lookup_df.withColumn("_is_probe", F.lit(False)),
            probe_df.withColumn("_is_probe", F.lit(True)),
        ]
    )
    running_aggs = {
        name: replace(agg, value=F.col(f"_{name}")) for name, agg in aggregates.items()
    }
    if delays is not None:
        result_df = _aggregate_as_of_with_delays(
            timeline, keys, time_col, sized_by, delays, running_aggs
        )
        return result_df.select(*probe_df.columns, "delay", *aggregates)
    return _aggregate_as_of(timeline, keys, time_col, sized_by, running_aggs).select(
        *probe_df.columns, *aggregates
    )


def _aggregate_as_of(
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sized_by: DataFrame | None,
    running_aggs: dict[str, RunningAggregate],
) -> DataFrame:
    scanner = OrderedGroupScanner.split(
        timeline, keys, [time_col, "_is_probe"], sized_by
    ).with_running(**running_aggs)
    return scanner.rows.where("_is_probe")


def _aggregate_as_of_with_delays(
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sized_by: DataFrame | None,
    delays: Sequence[int],
    running_aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Evaluate the aggregates with one window frame per delay, so each probe row is shuffled and sorted once.

    Probe rows are replicated per delay only in large groups.
    """

    def build_delay_struct(delay: int) -> Column:
        values = (
            agg.combine(agg.delayed(keys, time_col, delay), F.lit(None))
            for agg in running_aggs.values()
        )
        return F.struct(
            F.lit(delay).alias("delay"),
            *(value.alias(name) for name, value in zip(running_aggs, values)),
        )

    def aggregate_with_windows(df: DataFrame) -> DataFrame:
        result_df = df.withColumn(
            "_readings", F.array(*map(build_delay_struct, delays))
        ).where("_is_probe")
        return result_df.select(*df.columns, F.inline("_readings"))

    def aggregate_in_blocks(df: DataFrame, sizing_df: DataFrame) -> DataFrame:
        row_delays = F.when(F.col("_is_probe"), F.lit(list(delays))).otherwise(
            F.lit([0])
        )
        exploded_df = df.withColumn("delay", F.explode(row_delays)).withColumn(
            "_at", F.col(time_col) + F.col("delay")
        )
        return _aggregate_as_of(exploded_df, keys, "_at", sizing_df, running_aggs)

    sizing_df = timeline if sized_by is None else sized_by
    if not delays:
        return aggregate_in_blocks(timeline, sizing_df)
    if (is_large_group := build_large_group_predicate(sizing_df, keys)) is None:
        return aggregate_with_windows(timeline)
    large_df = materialize(timeline.where(is_large_group))
    return union_by_name(
        [
            aggregate_with_windows(timeline.where(~is_large_group)),
            aggregate_in_blocks(large_df, large_df),
        ]
    )


def add_max_in_range(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    reach: int,
) -> DataFrame:
    """Add to each probe row the maximum ``value_col`` of its key's lookup rows within ``reach`` of its ``time_col``.

    Time is bucketed into periods of ``2 * reach``, the width of a probe's range. Each range then
    covers one period from some offset (``_phase``) onward and the next period up to the same offset.
    With both periods sorted together by offset, the result is the maximum over the current period's
    lookup rows after the probe and the next period's lookup rows before it.
    """
    period_length = 2 * reach
    next_period_role, probe_role, current_period_role = range(3)

    def assign_period(df: DataFrame, role: int, shift: int) -> DataFrame:
        position = f"`{time_col}` - {shift}"
        phase = f"pmod({position}, {period_length})"
        return df.selectExpr(
            "*",
            f"{position} - {phase} AS _period",
            f"{phase} AS _phase",
            f"{role} AS _role",
        )

    lookup_df = drop_null_rows(lookup_df.select(*keys, time_col, value_col), keys)
    timeline = union_by_name(
        [
            assign_period(probe_df, probe_role, reach),
            assign_period(lookup_df, current_period_role, 0),
            assign_period(lookup_df, next_period_role, period_length),
        ]
    )
    scanner = OrderedGroupScanner.split(
        timeline, [*keys, "_period"], ["_phase", "_role"]
    ).with_running(
        _later=max_before(F.when(F.col("_role") == next_period_role, F.col(value_col))),
        _earlier=max_after(
            F.when(F.col("_role") == current_period_role, F.col(value_col))
        ),
    )
    result_df = scanner.rows.where(F.col("_role") == probe_role)
    return result_df.select(
        *probe_df.columns, F.greatest("_earlier", "_later").alias(value_col)
    )
