"""Concatenate each group's lines, in order, into a length-limited narrative.

A narrative is truncated at its limit, so only a group's first lines can appear in it. These are
found with running sums over all lines, which can spill to disk, and only the retained lines are
collected into an array. Memory per group is bounded by the limit rather than by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.operators.joins import broadcast_if_small, join_on
from callboard.operators.rows import asc_nulls_last, union_by_name
from callboard.operators.skew import build_large_group_predicate

# A group is first truncated in up to this many salt buckets, so the final step processes at most
# this many narratives' worth of text.
_MAX_SALT_BUCKETS = 8192
_SALT_BUCKETS_PER_PARTITION = 16
# Lines are joined directly to up to this many snapshots. With one-second ticks over a day, a line would
# fan out to about as many Fenwick blocks.
_MAX_DIRECT_JOIN_SNAPSHOTS = 8


@dataclass(frozen=True)
class NarrativeFormat:
    """Settings for concatenating non-empty lines of text into a narrative.

    Attributes:
        text: The column containing the line text.
        order: The sort columns, ascending with nulls last. Ties are broken by the text.
        separator: The string inserted between lines.
        limit: The maximum narrative length in characters.
    """

    text: str
    order: tuple[str, ...]
    separator: str
    limit: int

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(
                f"a narrative must be allowed at least one character, got {self.limit}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of a line, in order of sort precedence."""
        return (*self.order, self.text)

    def width(self) -> Column:
        """Return the length of a line in characters, including its separator."""
        return (F.length(self.text) + len(self.separator)).cast("bigint")


def truncate_lines(
    lines: DataFrame,
    keys: Sequence[str],
    fmt: NarrativeFormat,
    totals: Sequence[str] = (),
    sized_by: DataFrame | None = None,
    trimmed: Sequence[DataFrame] = (),
) -> DataFrame:
    """Keep each group's lines that end within the limit, plus the first line that does not.

    The result contains the keys, the line columns and ``offset``, the number of characters before the
    line. Columns in ``totals`` preserve their per-group sum, which is assigned to the first line.

    A line dropped from its salt bucket would also be dropped from the full group, so buckets are
    truncated first, in parallel. If most lines belong to small groups, pass a table to count group
    sizes from as ``sized_by``. The lines are then read twice, but small groups are shuffled only once.
    ``trimmed`` holds additional lines, already few per group, that are included only in the final step.
    """
    if sized_by is None:
        candidates = _truncate_salted_buckets(lines, keys, fmt, totals)
    elif (is_large := build_large_group_predicate(sized_by, keys)) is None:
        candidates = lines
    else:
        candidates = union_by_name(
            [
                lines.where(~is_large),
                _truncate_salted_buckets(lines.where(is_large), keys, fmt, totals),
            ]
        )
    return _truncate_small_groups(
        union_by_name([candidates, *trimmed]), keys, fmt, totals
    )


def truncate_lines_as_of(
    lines: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    fmt: NarrativeFormat,
    totals: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`truncate_lines` to the lines visible as of each distinct key and tick in ``snapshots``.

    ``tick_col`` is a ``bigint`` column in both inputs. It must be non-null in ``snapshots``; a line with a
    null tick is visible to every snapshot. ``earlier`` is a previous result of this function for other
    lines, which is merged with the new ones.

    Most groups have few snapshots, so their lines are joined to them directly. That would be quadratic for
    a group with many snapshots, so such groups are read separately and aggregated in Fenwick tree blocks.
    """
    snapshots = snapshots.select(*keys, tick_col)
    trimmed = [] if earlier is None else [earlier]
    if (
        is_large := build_large_group_predicate(
            snapshots, keys, _MAX_DIRECT_JOIN_SNAPSHOTS
        )
    ) is not None:
        trimmed.append(
            _truncate_fenwick_blocks(
                lines.where(is_large),
                snapshots.where(is_large),
                keys,
                tick_col,
                fmt,
                totals,
            )
        )
        lines = lines.where(~is_large)
        snapshots = snapshots.where(~is_large)
    pairs = join_on(
        lines.withColumnRenamed(tick_col, "_known_at"),
        broadcast_if_small(snapshots).distinct(),
        keys,
    )
    visible_lines = pairs.where(f"_known_at IS NULL OR _known_at <= `{tick_col}`")
    return truncate_lines(
        visible_lines, [*keys, tick_col], fmt, totals, trimmed=trimmed
    )


def _truncate_fenwick_blocks(
    lines: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    fmt: NarrativeFormat,
    totals: Sequence[str],
) -> DataFrame:
    """For each distinct snapshot, return the truncated lines of the Fenwick tree blocks that cover it.

    Ticks are relative to the group's first snapshot. A line is added to the blocks indexed by the nearest
    multiples of 1, 2, 4, ... at or above its tick, and a snapshot queries those indexed by the nearest
    multiples at or below its own. They share exactly one block if the line is not later than the
    snapshot, and none otherwise. A group with a single snapshot has a single block.
    """
    spans = (
        broadcast_if_small(snapshots)
        .groupBy(*keys)
        .agg(
            F.min(tick_col).alias("_start"),
            (F.max(tick_col) - F.min(tick_col)).alias("_span"),
        )
    )

    def explode_blocks(df: DataFrame, nearest_multiple_expr: str) -> DataFrame:
        blocks_expr = f"""
            if(_at = 0, array(0L),
               array_distinct(transform(sequence(0, length(bin(_span))), bits -> {nearest_multiple_expr})))"""
        return (
            join_on(df, spans, keys)
            .selectExpr("*", f"greatest(`{tick_col}` - _start, 0) AS _at")
            .where("_at <= _span")
            .selectExpr("*", f"explode({blocks_expr}) AS _block")
            .where("_block <= _span")
        )

    block_keys = [*keys, "_block"]
    line_blocks = explode_blocks(
        lines, "shiftleft(shiftright(_at - 1, bits) + 1, bits)"
    )
    snapshot_blocks = explode_blocks(
        snapshots.distinct(), "shiftleft(shiftright(_at, bits), bits)"
    ).select(*block_keys, tick_col)
    return join_on(
        snapshot_blocks,
        truncate_lines(line_blocks, block_keys, fmt, totals),
        block_keys,
    )


def _truncate_salted_buckets(
    lines: DataFrame, keys: Sequence[str], fmt: NarrativeFormat, totals: Sequence[str]
) -> DataFrame:
    """Split each group into salt buckets and truncate each bucket independently.

    The salt is the input partition ID plus a hash of the line, so the number of buckets grows with
    the input, and large numbers of identical lines are spread across buckets too.
    """
    salt = F.spark_partition_id() + F.pmod(
        F.hash(*fmt.columns), _SALT_BUCKETS_PER_PARTITION
    )
    return _truncate_small_groups(
        lines.withColumn("_share", F.pmod(salt, _MAX_SALT_BUCKETS)),
        [*keys, "_share"],
        fmt,
        totals,
    )


def _truncate_small_groups(
    lines: DataFrame, keys: Sequence[str], fmt: NarrativeFormat, totals: Sequence[str]
) -> DataFrame:
    """Single-step variant of :func:`truncate_lines` for groups that are known to be small."""
    window = Window.partitionBy(*keys).orderBy(*asc_nulls_last(fmt.columns))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = lines.select(
        *keys,
        *fmt.columns,
        F.coalesce(F.sum(fmt.width()).over(preceding_window), F.lit(0)).alias("offset"),
        *(F.sum(total).over(full_window).alias(total) for total in totals),
    )
    truncated = with_offsets.where(f"offset <= {fmt.limit + len(fmt.separator)}")
    return truncated.withColumns(
        {total: F.expr(f"if(offset = 0, `{total}`, 0)") for total in totals}
    )


def collect_ordered_lines(fmt: NarrativeFormat) -> Column:
    """Collect the text of a group's truncated lines into an array ordered by offset."""
    return F.sort_array(F.collect_list(F.struct("offset", fmt.text)))[fmt.text]


def narrative(
    lines: Column, fmt: NarrativeFormat, copies: Column | None = None
) -> Column:
    """Concatenate an array of lines, repeating each ``copies`` times, and truncate the result at the limit."""
    if copies is not None:
        # Every line has at least one character, so any lines or copies beyond the limit would be truncated anyway.
        repeat_count = F.least(copies, F.lit(fmt.limit)).cast("int")
        required_lines = F.slice(lines, 1, F.ceil(fmt.limit / repeat_count).cast("int"))
        repeated_lines = F.flatten(
            F.transform(required_lines, lambda line: F.array_repeat(line, repeat_count))
        )
        lines = F.when(copies > 1, repeated_lines).otherwise(lines)
    return F.substring(F.array_join(lines, fmt.separator), 1, fmt.limit)
