"""Reports on how the narrative length limit, lookback and noise rules affect the comment log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.noise import NoiseRule, is_noise, matching_rule_ids
from callboard.functions.text import mask_digits
from callboard.functions.times import SECOND, timestamp_to_seconds
from callboard.operators.joins import semi_join_large
from callboard.operators.narratives import (
    collect_ordered_lines,
    truncate_lines,
    narrative,
)
from callboard.operators.ordered import OrderedGroupScanner, sum_after, sum_before
from callboard.operators.rows import create_values_df, union_by_name, drop_null_rows
from callboard.operators.timeline import add_as_of_aggregates
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import narrative_lines, usable_lines
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_SKETCH_GROUPS = 512


def ordered_comment_lines(
    evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each event's usable lines with their line number and start position in the untruncated narrative."""
    fmt = settings.narrative
    lines = drop_null_rows(usable_lines(evcom, settings), ["eid"]).select(
        "eid", *fmt.columns
    )
    scanner = OrderedGroupScanner.split(
        lines, ["eid"], fmt.columns, sized_by=evcom
    ).with_running(lines_before=sum_before(F.lit(1)), offset=sum_before(fmt.width()))
    return scanner.rows.selectExpr(
        "eid", "lines_before + 1 AS line_no", "offset + 1 AS start_char", fmt.text
    )


def narrative_overflow(
    evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return events whose narrative exceeds the length limit, with the first line that does not fit.

    Prefiltering on total line length eliminates most events, so only the remaining events' text is shuffled.
    """
    fmt = settings.narrative
    max_widths = (
        narrative_lines(evcom, settings)
        .groupBy("eid")
        .agg(F.sum(fmt.width()).alias("width"))
    )
    lines = semi_join_large(
        usable_lines(evcom, settings),
        materialize(max_widths.where(f"width > {fmt.limit}")),
        ["eid"],
    )
    lines_with_width = lines.withColumns({"line_count": F.lit(1), "width": fmt.width()})
    events = (
        truncate_lines(lines_with_width, ["eid"], fmt, totals=["line_count", "width"])
        .groupBy("eid")
        .agg(
            F.sum("line_count").alias("line_count"),
            (F.sum("width") - len(fmt.separator)).alias("full_chars"),
            (F.count("*") - 1).alias("whole_lines"),
            F.max_by(fmt.text, "offset").alias("first_cut_line"),
        )
    )
    return events.where(F.col("full_chars") > fmt.limit)


def late_comment_loss(
    agency_event: DataFrame, evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count usable lines that become visible after their call's lookback ends, per agency and call type."""
    calls = accepted_calls(agency_event, "ag_id", "tycod").select(
        "eid",
        "ag_id",
        "tycod",
        (timestamp_to_seconds("created_at") + settings.call_lookback // SECOND).alias(
            "second"
        ),
    )
    line_counts = (
        usable_lines(evcom, settings)
        .groupBy("eid", timestamp_to_seconds("visible_at").alias("second"))
        .count()
    )
    calls_with_counts = add_as_of_aggregates(
        calls,
        line_counts,
        ["eid"],
        "second",
        sized_by=union_by_name([evcom, agency_event]),
        in_time=sum_before(F.col("count")),
        late=sum_after(F.col("count")),
    )
    totals = calls_with_counts.groupBy("ag_id", "tycod").agg(
        F.expr("count(*) AS call_count"),
        F.expr("count_if(late > 0) AS calls_with_loss"),
        F.expr("sum(in_time + late) AS line_count"),
        F.expr("sum(late) AS late_lines"),
    )
    return totals.withColumn("late_share", F.try_divide("late_lines", "line_count"))


def noise_rule_hits(
    evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each noise rule's total and exclusive matches among narrative lines in a single scan."""
    rules = settings.noise_rules
    # Explode each line to one row per matching rule, or one null-rule row. Only its first row counts toward the total.
    line_hits = (
        narrative_lines(evcom, settings)
        .select("eid", matching_rule_ids("comm", rules).alias("hits"))
        .selectExpr(
            "eid",
            "size(hits) AS hit_count",
            "posexplode_outer(hits) AS (listing, rule_id)",
        )
    )
    rule_stats = (
        union_by_name(
            [
                line_hits,
                create_values_df(
                    evcom.sparkSession, "rule_id", (rule.rule_id for rule in rules)
                ),
            ]
        )
        .groupBy("rule_id")
        .agg(
            F.expr("count(listing) AS matched_lines"),
            F.expr("count_if(hit_count = 1) AS sole_lines"),
            F.expr("count(DISTINCT if(hit_count > 0, eid, NULL)) AS event_count"),
            F.expr("count_if(hit_count = 0 OR listing = 0) AS first_listings"),
        )
    )
    summary = rule_stats.selectExpr(
        "collect_list(struct(rule_id, matched_lines, sole_lines, event_count)) AS rules",
        "sum(first_listings) AS all_lines",
    )
    return (
        summary.selectExpr("inline(rules)", "all_lines")
        .where("rule_id IS NOT NULL")
        .withColumn("line_share", F.try_divide("matched_lines", "all_lines"))
        .drop("all_lines")
    )


def noise_rule_change_impact(
    evcom: DataFrame,
    old_rules: Sequence[NoiseRule],
    new_rules: Sequence[NoiseRule],
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return events whose narrative would change under the new rules.

    Narratives are built only for events with a line that the old and new rules classify differently.
    """
    fmt = settings.narrative
    lines = narrative_lines(evcom, settings)
    removed_rules = [rule for rule in old_rules if rule not in new_rules]
    added_rules = [rule for rule in new_rules if rule not in old_rules]
    shared_rules = [rule for rule in old_rules if rule in new_rules]
    passes_old = ~is_noise("comm", removed_rules)
    passes_new = ~is_noise("comm", added_rules)

    affected_eids = (
        lines.where(passes_old != passes_new)
        .where(~is_noise("comm", shared_rules))
        .select("eid")
        .distinct()
    )
    variants = F.array(F.when(passes_old, "old"), F.when(passes_new, "new"))
    variant_lines = (
        semi_join_large(
            lines.where(~is_noise("comm", shared_rules)),
            materialize(affected_eids),
            ["eid"],
        )
        .select(
            "eid",
            *fmt.columns,
            F.explode(variants).alias("variant"),
            F.lit(1).alias("line_count"),
        )
        .where("variant IS NOT NULL")
    )
    narratives = (
        truncate_lines(variant_lines, ["eid", "variant"], fmt, totals=["line_count"])
        .groupBy("eid", "variant")
        .agg(
            F.sum("line_count").alias("line_count"),
            narrative(collect_ordered_lines(fmt), fmt).alias("comments"),
        )
    )
    comparison = narratives.groupBy("eid").agg(
        F.expr("sum(if(variant = 'new', line_count, -line_count)) AS added_lines"),
        F.expr("max(if(variant = 'old', comments, NULL)) AS old_comments"),
        F.expr("max(if(variant = 'new', comments, NULL)) AS new_comments"),
    )
    return comparison.where("NOT old_comments <=> new_comments")


def frequent_line_shapes(
    evcom: DataFrame, min_share: float, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the most frequent shapes (digit-masked text) of usable lines, as candidates for new noise rules.

    Every shape covering at least ``min_share`` of the lines is reported, and none covering less than half that.
    Counts come from a frequent-items sketch to avoid shuffling the lines. The sketch is sized for an error
    below a quarter of ``min_share``, and results are filtered at three quarters of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    shapes = usable_lines(evcom, settings).select(
        mask_digits("comm").alias("shape"),
        F.pmod(F.spark_partition_id(), _SKETCH_GROUPS).alias("group"),
    )
    sketches = shapes.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(shape, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS lines"),
    )
    # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches to merge.
    merged_sketch = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(lines) AS lines"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "lines"
        )
        .where(F.col("count") >= F.col("lines") * (0.75 * min_share))
        .selectExpr("item AS shape", "count AS line_estimate")
    )
