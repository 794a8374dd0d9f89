"""Text features from the event comments available shortly after a call is created.

Words are hashed to *terms*, and each event's terms are sorted by the time they first became visible.
A call's *early text* is a prefix of that list, keyed by event ID and prefix length. The number of
prefixes per event is bounded regardless of its call count, so models run per text rather than per call.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.times import SECOND, timestamp_to_seconds
from callboard.operators.joins import broadcast_if_small, join_on
from callboard.sources.storage import materialize

TEXT_KEY = ("eid", "term_count")

# Number of hash buckets, which caps the length of the term list even for the largest event.
_NUM_TERM_BUCKETS = 1 << 11


@dataclass(frozen=True)
class CallTexts:
    """Calls and their early texts.

    Attributes:
        calls: The calls with their ``term_count``. A line with no words still produces a term, so
            the count is 0 only if the call has no lines by its cutoff.
        events: One row per event with a sorted ``sightings`` array. Each element packs a term and
            its first-seen time, in seconds, into one integer.
    """

    calls: DataFrame
    events: DataFrame

    @classmethod
    def of(
        cls, calls_df: DataFrame, lines_df: DataFrame, cutoff_delay: timedelta
    ) -> CallTexts:
        """Build each call's text from its event's lines that were visible by ``created_at + cutoff_delay``."""
        calls_with_cutoff_df = materialize(
            calls_df.withColumn(
                "cutoff", timestamp_to_seconds("created_at") + cutoff_delay // SECOND
            )
        )
        event_terms_df = materialize(
            _get_line_occurrences(
                lines_df, calls_with_cutoff_df.select("eid", "cutoff")
            )
        )
        step_sizes = ", ".join(
            str(1 << bit) for bit in reversed(range(_NUM_TERM_BUCKETS.bit_length()))
        )
        within_cutoff_expr = (
            f"try_element_at(sightings, found + step) div {_NUM_TERM_BUCKETS} <= cutoff"
        )
        binary_search_expr = f"aggregate(array({step_sizes}), 0, (found, step) -> if({within_cutoff_expr}, found + step, found))"
        term_counts_df = join_on(
            calls_with_cutoff_df, event_terms_df, ["eid"], "left"
        ).selectExpr(*calls_df.columns, f"{binary_search_expr} AS term_count")
        return cls(materialize(term_counts_df), event_terms_df)

    def where(self, condition: Column | str) -> CallTexts:
        """Filter the calls by ``condition``."""
        return replace(self, calls=self.calls.where(condition))

    def texts(self, *columns: str) -> DataFrame:
        """Return the ``terms`` of the calls' non-empty texts, deduplicated by text key and the given call columns."""
        text_keys_df = (
            self.calls.where("term_count > 0").select(*TEXT_KEY, *columns).distinct()
        )
        terms_expr = f"transform(slice(sightings, 1, term_count), sighting -> string(sighting % {_NUM_TERM_BUCKETS}))"
        return join_on(text_keys_df, self.events, ["eid"]).selectExpr(
            *text_keys_df.columns, f"{terms_expr} AS terms"
        )


def build_term_vectorizer(output_col: str = "features") -> CountVectorizerModel:
    """Build a stage that encodes ``terms`` as a binary vector. Terms are already hashed, so each is its own index."""
    return CountVectorizerModel.from_vocabulary(
        [str(term) for term in range(_NUM_TERM_BUCKETS)],
        "terms",
        output_col,
        binary=True,
    )


def _get_line_occurrences(lines_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    latest_cutoffs_df = (
        broadcast_if_small(cutoffs_df)
        .groupBy("eid")
        .agg(F.max("cutoff").alias("last_cutoff"))
    )
    words = F.regexp_extract_all("comm", F.lit(r"\p{L}+"), 0)
    return (
        join_on(
            lines_df.select(
                "eid", "comm", timestamp_to_seconds("visible_at").alias("second")
            ),
            latest_cutoffs_df,
            ["eid"],
        )
        .where("second <= last_cutoff")
        .select("eid", "second", F.explode_outer(words).alias("word"))
        .groupBy(
            "eid", F.pmod(F.hash(F.lower("word")), _NUM_TERM_BUCKETS).alias("term")
        )
        .agg(F.min("second").alias("second"))
        .groupBy("eid")
        .agg(
            F.expr(
                f"sort_array(collect_list(second * {_NUM_TERM_BUCKETS} + term)) AS sightings"
            )
        )
    )
