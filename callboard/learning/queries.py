"""Entry points that train and apply the models on a directory of exported tables.

Each model is trained on data before ``learn_before`` and applied to unseen data. Models are saved
to ``model_path``, which must not already exist, or by default to a new directory in shared storage.
"""

from __future__ import annotations

from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.times import time_literal
from callboard.learning import (
    call_types,
    durations,
    major_calls,
    noise_lines,
    rule_proposals,
)
from callboard.learning.early_words import CallTexts
from callboard.schemas import CALL_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize, resolve_output_root
from callboard.sources.tables import TableFolder

# Train/test cutoffs for the exported history. Durations use the earliest so that calls have time to close.
CALLS_TRAIN_CUTOFF = datetime(2024, 1, 15, 10)
DURATIONS_TRAIN_CUTOFF = datetime(2024, 1, 13)
LABELS_TRAIN_CUTOFF = datetime(2024, 1, 15, 13)

Rows = TypeVar("Rows", DataFrame, CallTexts)


def _split_by_time(dataset: Rows, time_col: str, at: datetime) -> tuple[Rows, Rows]:
    is_before_cutoff = F.col(time_col) < time_literal(at)
    return dataset.where(is_before_cutoff), dataset.where(~is_before_cutoff)


def predict_major_calls(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = CALLS_TRAIN_CUTOFF,
    model_path: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score how likely each call is to need three or more units, and save the model."""
    agency_event, evcom, un_hi = TableFolder(spark, data_dir).read_all(
        "agency_event", "evcom", "un_hi"
    )
    calls_df = major_calls.with_major_label(
        major_calls.get_call_features(agency_event), un_hi, settings=settings
    )
    train_texts, test_texts = _split_by_time(
        major_calls.describe(calls_df, evcom, settings), "created_at", learn_before
    )
    model = major_calls.train(train_texts)
    model.save(resolve_output_root(spark, model_path))
    return major_calls.score_calls(model, test_texts).select(
        *CALL_KEY, "is_major", "score"
    )


def suggest_call_type(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = CALLS_TRAIN_CUTOFF,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Suggest each call's type from its first comment lines and return it with the assigned type."""
    tables = TableFolder(spark, data_dir).read_all("agency_event", "evcom")
    train_texts, test_texts = _split_by_time(
        call_types.build_call_texts(*tables, settings), "created_at", learn_before
    )
    return call_types.suggest_types(call_types.train(train_texts), test_texts).select(
        *CALL_KEY, "tycod", "suggested_tycod"
    )


def predict_call_duration(
    spark: SparkSession, data_dir: str, learn_before: datetime = DURATIONS_TRAIN_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each call."""
    calls_df = durations.get_calls_with_durations(
        TableFolder(spark, data_dir).read("agency_event")
    )
    train_df, test_df = _split_by_time(
        materialize(calls_df), "created_at", learn_before
    )
    predictions_df = durations.with_predicted_seconds(test_df, train_df)
    return predictions_df.selectExpr(
        *CALL_KEY, "open_seconds AS actual_seconds", "predicted_seconds"
    )


def learn_noise_lines(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = LABELS_TRAIN_CUTOFF,
    model_path: str | None = None,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the noise score and rule-based classification of each distinct narrative text, and save the model."""
    comment_review, evcom = TableFolder(spark, data_dir).read_all(
        "comment_review", "evcom"
    )
    train_df, _ = _split_by_time(comment_review, "reviewed_at", learn_before)
    model = noise_lines.train(train_df, settings)
    model.save(resolve_output_root(spark, model_path))
    return noise_lines.score_texts(model, evcom, settings)


def propose_noise_rules(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = LABELS_TRAIN_CUTOFF,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Propose new noise patterns, each with an example, its match counts in the log and its held-out precision."""
    comment_review, evcom = TableFolder(spark, data_dir).read_all(
        "comment_review", "evcom"
    )
    train_df, test_df = _split_by_time(comment_review, "reviewed_at", learn_before)
    return rule_proposals.evaluate_rules(
        rule_proposals.propose_rules(train_df, settings=settings),
        test_df,
        evcom,
        settings,
    )
