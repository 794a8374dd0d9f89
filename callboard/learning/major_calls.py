"""Predict, one poll interval after creation, which calls will need many units.

Each call is scored separately on its early text and its categorical features, and the two scores
are averaged. Scoring them separately avoids duplicating a large event's text for each of its calls.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.times import interval
from callboard.learning.early_words import TEXT_KEY, CallTexts, build_term_vectorizer
from callboard.learning.models import fit_scorer, with_score
from callboard.operators.joins import join_on
from callboard.operators.rows import union_by_name
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import (
    get_arrival_records,
    get_first_arrivals,
    with_unit_count_at_deadline,
)
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize

MAJOR_CALL_MIN_UNITS = 3

# Columns and feature crosses available at call creation. Each combination of values is one feature.
_CATEGORICAL_FEATURES = (("ag_id",), ("tycod",), ("tycod", "sub_tycod"), ("esz",))
_NUM_CATEGORICAL_BUCKETS = 1 << 15


def get_call_features(agency_event: DataFrame) -> DataFrame:
    """Return the accepted calls with the model's categorical feature columns."""
    return accepted_calls(
        agency_event,
        *dict.fromkeys(
            column for feature_cols in _CATEGORICAL_FEATURES for column in feature_cols
        ),
    )


def with_major_label(
    calls_df: DataFrame,
    un_hi: DataFrame,
    min_units: int = MAJOR_CALL_MIN_UNITS,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``is_major``: whether at least ``min_units`` units arrived within the unit lookback window."""
    calls_with_deadline_df = calls_df.withColumn(
        "deadline_at", F.col("created_at") + interval(settings.unit_lookback)
    )
    unit_counts_df = with_unit_count_at_deadline(
        calls_with_deadline_df, get_first_arrivals(get_arrival_records(un_hi, settings))
    )
    return unit_counts_df.select(
        *calls_df.columns, (F.zeroifnull("unit_count") >= min_units).alias("is_major")
    )


def describe(
    calls_df: DataFrame, evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> CallTexts:
    """Build the early text for each call, including system and noise lines."""
    return CallTexts.of(calls_df, evcom.where("comm != ''"), settings.interval)


def train(call_texts: CallTexts) -> PipelineModel:
    """Fit the model on labelled calls. Feature hashing handles unseen and null values."""
    feature_dfs = _text_only_features(
        call_texts.texts("is_major")
    ), _categorical_only_features(call_texts.calls)
    train_df = materialize(
        union_by_name(df.select("terms", "traits", "is_major") for df in feature_dfs)
    )
    stages = [
        build_term_vectorizer("term_vector"),
        HashingTF(
            inputCol="traits",
            outputCol="trait_vector",
            numFeatures=_NUM_CATEGORICAL_BUCKETS,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["term_vector", "trait_vector"], outputCol="features"
        ),
    ]
    return fit_scorer(train_df, PipelineModel(stages), "is_major", penalty=0.001)


def score_calls(model: PipelineModel, call_texts: CallTexts) -> DataFrame:
    """Add ``score`` using a fitted or loaded model. Calls with no text are scored on categorical features only."""
    text_scores_df = with_score(
        model, _text_only_features(call_texts.texts())
    ).selectExpr(*TEXT_KEY, "score AS text_score")
    scored_df = join_on(
        with_score(model, _categorical_only_features(call_texts.calls)),
        text_scores_df,
        TEXT_KEY,
        "left",
    )
    return scored_df.selectExpr(
        *call_texts.calls.columns, "(score + coalesce(text_score, score)) / 2 AS score"
    )


def _text_only_features(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("traits", F.array().cast("array<int>"))


def _categorical_only_features(calls_df: DataFrame) -> DataFrame:
    feature_hashes = F.array(
        *(
            F.hash(F.lit(" ".join(feature_cols)), *feature_cols)
            for feature_cols in _CATEGORICAL_FEATURES
        )
    )
    return calls_df.withColumns(
        {"terms": F.array().cast("array<string>"), "traits": feature_hashes}
    )
