"""Tests for language identification on held-out texts in three synthetic languages."""

import pytest

from callboard.llm.language_id import LanguageModel, train_language_model
from callboard.llm.sampling import sample_labelled_texts, sample_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    evaluate_on_texts,
    documents,
    generate_prose,
)
from tests.support.tables import assert_rows_equal, assert_results_equal


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    rows += [
        (None, "north"),
        ("123", "digits"),
        (generate_prose(1), None),
        *[(generate_prose(0, 200, "south"), "north")] * 500,
    ]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_identifies_language_of_held_out_texts_of_any_length(spark, model):
    cases = [
        (generate_prose(500 + num_words, num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (6, 20, 300, 50_000)
    ]
    predictions = evaluate_on_texts(
        spark, [text.upper() for text, _ in cases], model.predict("text")
    )
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_prose(1, 2000, 'north')} {generate_prose(2, 8000, 'south')}"
    assert evaluate_on_texts(spark, [text], model.predict("text")["lang"]) == ["south"]


def test_texts_without_letters_are_undetermined_and_unknown_script_is_rejected(
    spark, model
):
    predictions = evaluate_on_texts(
        spark, [*EDGE_CASE_TEXTS, "́ Ⅷ ²"], model.predict("text")
    )
    assert [tuple(prediction) for prediction in predictions[:5] + predictions[-1:]] == [
        ("und", 0, 0, True)
    ] * 6
    assert all(
        prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        for prediction in predictions[5:-1]
    )
    assert predictions[8].rejected


@pytest.mark.parametrize(
    ("languages", "wanted"),
    [("", ("und", 0, True)), ("a", ("a", 1, False)), ("ba", ("a", 0.5, True))],
)
def test_prediction_with_zero_one_or_tied_languages(spark, languages, wanted):
    model = LanguageModel(dict.fromkeys(languages, generate_prose(2, 900).encode()))
    (prediction,) = evaluate_on_texts(spark, [generate_prose(2)], model.predict("text"))
    assert (prediction.lang, round(prediction.score, 3), prediction.rejected) == wanted


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    texts_df = documents(
        spark, [generate_prose(n, 10) for n in range(200)] + ["x" * 5000]
    ).select("text")
    sample_df = sample_texts(texts_df, 100, 1000)
    assert 900 < sum(len(row.text) for row in sample_df.collect()) <= 1000
    assert_results_equal(sample_df, sample_texts(texts_df.repartition(7), 100, 1000))
    assert sample_texts(texts_df, 5, 10**6).count() == 5


def test_sampling_handles_null_and_conflicting_labels(spark):
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (9, 1)], "doc_id long, toxic int"
    )
    assert_rows_equal(
        sample_labelled_texts(documents(spark, "abc"), labels_df, "toxic", 10),
        ("a", 1),
        ("c", 0),
    )
