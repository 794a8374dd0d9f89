"""Rules for detecting pasted lookup results and system messages in comment lines."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NoiseRule:
    """A case-sensitive Java regular expression, matched anywhere in a line.

    ``marker`` is an optional literal substring that every match must contain. It acts as a prefilter:
    lines without it skip regex evaluation, which otherwise dominates scans of the comment log.
    """

    rule_id: str
    pattern: str
    marker: str = ""


# Default noise patterns: uppercase labels, slash-delimited codes, lookup footers, separator lines,
# flagged ten-codes, licence lookups, banners, field-event notices and hold notices.
NOISE_RULES = (
    NoiseRule("N1", r"^[A-Z,/]{3,}(\s[A-Z]{2,})?(\s[A-Z]{2,})?:", marker=":"),
    NoiseRule("N2", r"[A-Z,^0-9]{3,}/", marker="/"),
    NoiseRule("N3", r"END OF (K)?DOR RESPONSE", marker="DOR RESPONSE"),
    NoiseRule("N4", r"-{3,}", marker="---"),
    NoiseRule("N5", r"10-[0-9]{2} \*{2,}", marker="**"),
    NoiseRule("N6", r"LICENSE:", marker=":"),
    NoiseRule("N7", r"\*{3,}", marker="**"),
    NoiseRule("N8", r"Field Event", marker="Field Event"),
    NoiseRule("N9", r"\*{2} Event held for [0-9]{2} minutes", marker="**"),
)


def is_noise(column: str, rules: Iterable[NoiseRule] = NOISE_RULES) -> Column:
    """Return whether any rule matches the text. A marker shared by several rules is checked only once."""
    text = F.col(column)
    matches_by_marker = defaultdict(list)
    for rule in rules:
        matches_by_marker[rule.marker].append(text.rlike(rule.pattern))
    predicates = (
        text.contains(marker) & reduce(operator.or_, matches)
        for marker, matches in matches_by_marker.items()
    )
    return reduce(operator.or_, predicates, F.lit(False))


def matching_rule_ids(column: str, rules: Iterable[NoiseRule] = NOISE_RULES) -> Column:
    """Return an array of the IDs of the rules that match the text, in rule order."""
    rules = list(rules)
    nullable_ids = F.array(
        *(F.when(is_noise(column, [rule]), rule.rule_id) for rule in rules)
    )
    matched_ids = F.array_except(
        nullable_ids.cast("array<string>"), F.expr("array(string(NULL))")
    )
    return F.when(is_noise(column, rules), matched_ids).otherwise(F.array())
