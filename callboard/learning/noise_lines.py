"""Train a classifier on labelled lines to catch the noise rules' false negatives and false positives."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.noise import matching_rule_ids
from callboard.functions.text import mask_digits
from callboard.learning.models import fit_scorer, with_score
from callboard.plans.logs import narrative_lines
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize


def get_labelled_lines(comment_review: DataFrame) -> DataFrame:
    """Return the reviews with non-empty text and a non-null label. The same text may have conflicting labels."""
    return comment_review.where("comm != '' AND is_noise IS NOT NULL")


def with_line_features(
    lines_df: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``rule_noise`` and ``tokens``: the digit-masked line's words and symbol sequences, plus its rule matches.

    Using rule matches as features gives the model the rules as a baseline, so it only has to learn their errors.
    """
    text_tokens = F.regexp_extract_all(
        mask_digits("comm"), F.lit(r"\p{L}+|[^\p{L} ]+"), 0
    )
    return (
        lines_df.withColumn("hits", matching_rule_ids("comm", settings.noise_rules))
        .withColumn("rule_noise", F.size("hits") > 0)
        .withColumn(
            "tokens",
            F.concat(
                text_tokens,
                "hits",
                F.expr("if(rule_noise, array('any rule'), array())"),
            ),
        )
        .drop("hits")
    )


def train(
    comment_review: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Fit the noise classifier, falling back to the rules unless the labels include both classes."""
    train_df = materialize(
        with_line_features(get_labelled_lines(comment_review), settings)
    )
    vectorizer = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True
    )
    return fit_scorer(
        train_df, vectorizer, "is_noise", penalty=0.0005, fallback="rule_noise"
    )


def score_texts(
    model: PipelineModel, evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each distinct narrative text once. A score of 0.5 or higher predicts noise."""
    texts_df = (
        narrative_lines(evcom, settings)
        .groupBy("comm")
        .agg(F.count("*").alias("line_count"))
    )
    return with_score(model, with_line_features(texts_df, settings)).drop("tokens")
