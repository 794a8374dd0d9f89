"""Tests for gated attention gradients and for the quality model on held-out texts."""

import numpy as np
import pytest

from callboard.llm.attention import GatedAttention
from callboard.llm.quality import QualityTrainingConfig, train_quality_model
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_on_texts, generate_prose


def make_prose_with_spam(seed, passages_before, passages_after):
    """Generate prose with one synthetic spam passage between the given numbers of clean passages."""
    spam = " ".join(f"{word.upper()}$$$" for word in generate_prose(seed, 32).split())
    return f"{generate_prose(seed + 1, 32 * passages_before)} {spam} {generate_prose(seed + 2, 32 * passages_after)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_prose(n, 32 * (1 + n % 9)), 1) for n in range(150)] + [
        (make_prose_with_spam(n, n % 5, n % 4), 0) for n in range(80)
    ]
    rows += [(None, 1), ("unlabelled", None)]
    return train_quality_model(
        spark.createDataFrame(rows, "text string, label int"),
        QualityTrainingConfig(steps=500),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention._make(
        rng.normal(size=param.shape) for param in GatedAttention.initial(5, 3, rng)
    )
    features = rng.normal(size=(8, 5))
    offsets = np.array([0, 1, 5, 8])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name, delta):
        scores = (
            network._replace(**{name: getattr(network, name) + delta})
            .forward(features, offsets)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradient(features, offsets, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_attention_locates_spam_passage_using_only_document_labels(spark, model):
    predictions = evaluate_on_texts(
        spark,
        [
            make_prose_with_spam(1000 + position, position, 11 - position)
            for position in range(12)
        ],
        model.judge("text"),
    )
    assert [
        (prediction.passages, prediction.key_passage) for prediction in predictions
    ] == [(12, position) for position in range(12)]
    assert max(prediction.score for prediction in predictions) < 0.3


def test_clean_texts_of_any_length_score_high(spark, model):
    texts = [
        generate_prose(2000 + num_words, num_words)
        for num_words in (20, 33, 500, 100_000)
    ]
    assert min(evaluate_on_texts(spark, texts, model.judge("text")["score"])) > 0.7


def test_score_is_independent_of_other_rows(spark, model):
    scores = evaluate_on_texts(
        spark,
        [generate_prose(1), generate_prose(1), generate_prose(2), generate_prose(1)]
        * 3,
        model.judge("text")["score"],
    )
    assert scores[0] == pytest.approx(scores[1]) == pytest.approx(scores[-1])


def test_edge_cases_get_valid_scores_and_blank_texts_score_zero(spark, model):
    predictions = evaluate_on_texts(spark, EDGE_CASE_TEXTS, model.judge("text"))
    assert [tuple(prediction) for prediction in predictions[:4]] == [(0, 0, None)] * 4
    assert all(0 <= prediction.score <= 1 for prediction in predictions)


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = train_quality_model(
        spark.createDataFrame([], "text string, label int")
    )
    assert evaluate_on_texts(
        spark, ["any words"], untrained_model.judge("text")["score"]
    ) == [0.5]
