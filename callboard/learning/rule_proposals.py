"""Mine a small set of readable noise patterns from labelled lines and evaluate them on the full log."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.noise import NoiseRule, is_noise, matching_rule_ids
from callboard.learning.noise_lines import get_labelled_lines
from callboard.operators.joins import join_on
from callboard.operators.rows import top_n_per_key, create_values_df, union_by_name
from callboard.plans.logs import usable_lines
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize

# Candidate phrases are word n-grams of this length; shorter lines are used whole.
_MAX_PHRASE_WORDS = 4
_NUMBER_PATTERN = "[0-9]+"


def propose_rules(
    comment_review: DataFrame,
    max_rules: int = 10,
    min_lines: int = 3,
    min_precision: float = 0.8,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> list[NoiseRule]:
    """Return up to ``max_rules`` rules for noise that the current rules miss, ordered by descending support.

    Numbers in a phrase are generalised to match any number. A phrase qualifies if it occurs in at
    least ``min_lines`` noise lines with a precision of at least ``min_precision``. Each noise line then
    counts only towards its top-ranked phrase, so overlapping phrases from one message yield a single rule.
    """
    unmatched_df = get_labelled_lines(comment_review).where(
        ~is_noise("comm", settings.noise_rules)
    )
    phrases_df = materialize(_extract_phrase_patterns(unmatched_df))
    candidates_df = (
        phrases_df.groupBy("pattern")
        .agg(F.count_if("is_noise").alias("noise_lines"), F.count("*").alias("lines"))
        .where(
            (F.col("noise_lines") >= min_lines)
            & (F.col("noise_lines") >= F.col("lines") * min_precision)
        )
    )
    letter_count = F.regexp_count("pattern", F.lit(r"\p{L}"))
    sort_order = [
        F.desc("noise_lines"),
        F.asc("lines"),
        F.desc(letter_count),
        F.asc("pattern"),
    ]
    best_phrases_df = top_n_per_key(
        join_on(phrases_df.where("is_noise"), candidates_df, ["pattern"]),
        ["review_id"],
        sort_order,
    )
    support_df = (
        best_phrases_df.groupBy("pattern").count().where(F.col("count") >= min_lines)
    )
    top_rows = support_df.orderBy(F.desc("count"), "pattern").limit(max_rules).collect()
    return [
        NoiseRule(f"new-{rank}", row.pattern, _marker(row.pattern))
        for rank, row in enumerate(top_rows, start=1)
    ]


def _marker(pattern: str) -> str:
    """Return the longest literal substring of a phrase pattern."""
    return re.sub(r"\\(.)", r"\1", max(pattern.split(_NUMBER_PATTERN), key=len))


def _extract_phrase_patterns(reviews_df: DataFrame) -> DataFrame:
    """Extract each labelled line's distinct phrases as regular expressions."""
    escaped_text = F.regexp_replace("comm", r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    words = F.split(
        F.regexp_replace(escaped_text, _NUMBER_PATTERN, _NUMBER_PATTERN), " "
    )
    starts_expr = f"sequence(1, greatest(size(words) - {_MAX_PHRASE_WORDS - 1}, 1))"
    phrases_expr = f"transform({starts_expr}, start -> array_join(slice(words, start, {_MAX_PHRASE_WORDS}), ' '))"
    patterns_df = reviews_df.withColumn("words", words).selectExpr(
        "review_id", "is_noise", f"explode(array_distinct({phrases_expr})) AS pattern"
    )
    # Drop phrases with no letters, such as a bare number, because they would match many unrelated lines.
    return patterns_df.where(F.col("pattern").rlike(r"\p{L}"))


def evaluate_rules(
    rules: Sequence[NoiseRule],
    held_out_df: DataFrame,
    evcom: DataFrame,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report the additional log lines each rule would filter out, and its precision on held-out labels."""
    lines_df = union_by_name(
        [
            usable_lines(evcom, settings).select("eid", "comm"),
            get_labelled_lines(held_out_df)
            .where(~is_noise("comm", settings.noise_rules))
            .select("comm", "is_noise"),
        ]
    )
    matches_df = lines_df.withColumn(
        "rule_id", F.explode(matching_rule_ids("comm", rules))
    )
    pattern_by_rule_id = F.create_map(
        *(F.lit(value) for rule in rules for value in (rule.rule_id, rule.pattern))
    )
    return (
        union_by_name(
            [
                matches_df,
                create_values_df(
                    evcom.sparkSession, "rule_id", (rule.rule_id for rule in rules)
                ),
            ]
        )
        .groupBy(
            "rule_id",
            pattern_by_rule_id.cast("map<string, string>")[F.col("rule_id")].alias(
                "pattern"
            ),
        )
        .agg(
            F.expr("min(comm) AS example"),
            F.expr("count(comm) - count(is_noise) AS log_lines"),
            F.expr("count(DISTINCT eid) AS log_events"),
            F.expr("count(is_noise) AS held_out_lines"),
            F.expr("avg(int(is_noise)) AS held_out_precision"),
        )
    )
