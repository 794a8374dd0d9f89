"""Suggest a call's type from the usable comment lines in its first poll interval."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame

from callboard.learning.early_words import TEXT_KEY, CallTexts, build_term_vectorizer
from callboard.operators.joins import join_on
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import usable_lines
from callboard.settings import DEFAULT_SETTINGS, PollSettings


def build_call_texts(
    agency_event: DataFrame, evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> CallTexts:
    """Return the accepted calls that have a usable line by the end of their first poll interval, with ``tycod``."""
    calls_df = accepted_calls(agency_event, "tycod")
    return CallTexts.of(
        calls_df, usable_lines(evcom, settings), settings.interval
    ).where("term_count > 0")


def train(call_texts: CallTexts) -> PipelineModel:
    """Fit a naive Bayes model, which needs a single pass. Training examples are deduplicated by text and type."""
    labelled_texts = call_texts.where("tycod IS NOT NULL")
    label_indexer = StringIndexer(inputCol="tycod", outputCol="label").fit(
        labelled_texts.calls
    )
    if not label_indexer.labels:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, string(NULL) AS suggested_tycod FROM __THIS__"
                )
            ]
        )
    stages = [
        build_term_vectorizer(),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="suggested_tycod",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(labelled_texts.texts("tycod"))
    )


def suggest_types(model: PipelineModel, call_texts: CallTexts) -> DataFrame:
    """Return the calls with ``suggested_tycod``, which is null if the model had no training data."""
    suggestions_df = model.transform(call_texts.texts()).select(
        *TEXT_KEY, "suggested_tycod"
    )
    return join_on(call_texts.calls, suggestions_df, TEXT_KEY)
