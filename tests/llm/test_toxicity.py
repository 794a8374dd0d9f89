"""Test the subsequence kernel against brute force and the classifier on held-out texts. The insults are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from callboard.llm.string_kernel import KernelMachine, SubsequenceKernel
from callboard.llm.toxicity import label_sentences, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_on_texts, generate_prose

INSULTS = ("blockhead", "nitwit", "dunderpate")


def make_training_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int").coalesce(2)


def brute_force_kernel(kernel, left_word, right_word):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for order in kernel.orders:
            for indices in combinations(range(len(padded)), order):
                gaps = indices[-1] - indices[0] + 1 - order
                weights[
                    "".join(padded[index] for index in indices)
                ] += kernel.decay**gaps * (gaps <= kernel.most_gaps)
        return weights

    def dot(left, right):
        return sum(weight * right[subsequence] for subsequence, weight in left.items())

    left_vec = extract_features(left_word)
    right_vec = extract_features(right_word)
    return (
        dot(left_vec, right_vec)
        / (dot(left_vec, left_vec) * dot(right_vec, right_vec)) ** 0.5
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (f"{generate_prose(n, 6)} {INSULTS[n % 3]} {generate_prose(-n, 4)}", 1)
        for n in range(1, 40)
    ]
    return train_toxicity_model(
        make_training_df(
            spark,
            toxic_rows
            + [(generate_prose(n, 10), 0) for n in range(100, 500)]
            + [(None, None)],
        )
    )


def test_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    words = ["a", "banana", "bandana", "aaaaaaa", "nitwit", "nixtwit", "жаши"]
    expected = [
        [brute_force_kernel(kernel, left, right) for right in words] for left in words
    ]
    assert kernel.matrix(pa.array(words), pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_kernel_machine_reaches_unit_margin_with_all_words_as_landmarks():
    words = pa.array(["nitwit", "knitwear", "blockhead", "blockade", "head"])
    labels = np.array([1, -1, 1, -1, -1])
    classifier = KernelMachine.fit(
        SubsequenceKernel(), words, labels, np.full(5, 1000.0), words
    )
    assert (labels * classifier.margins(words)).min() == pytest.approx(1, abs=0.01)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "NITWIT!",
        "n i t w i t",
        "n.i.t.w.i.t",
        "block-head",
        "blockxhead",
        "bloockhead",
        "dunder7pate",
    ]
    assert (
        min(
            evaluate_on_texts(
                spark,
                (
                    f"{generate_prose(1)} {word} {generate_prose(2)}"
                    for word in obfuscated
                ),
                model.score("text"),
            )
        )
        >= 0.7
    )


def test_detects_short_insult_with_inserted_character(spark):
    insults = ("twerp", "dolt", "chump")
    training_rows = [
        (f"{generate_prose(n, 6)} {insults[n % 3]}", 1) for n in range(60)
    ] + [(generate_prose(n), 0) for n in range(100, 200)]
    obfuscated = [
        f"{word[:pos]}{char}{word[pos:]}"
        for word in insults
        for pos in range(1, len(word))
        for char in "xa7"
    ]
    texts = [
        *obfuscated,
        *(
            generate_prose(n, 200, language)
            for n in range(300, 310)
            for language in ("north", "east")
        ),
    ]
    scores = evaluate_on_texts(
        spark,
        texts,
        train_toxicity_model(make_training_df(spark, training_rows)).score("text"),
    )
    assert [text for text, score in zip(texts, scores) if score >= 0.7] == obfuscated


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_score, toxic_score = evaluate_on_texts(
        spark,
        [generate_prose(3, 100_000), generate_prose(3, 100_000) + " nitwit"],
        model.score("text"),
    )
    assert clean_score < 0.3 and toxic_score > 0.9


def test_edge_case_texts_are_clean_and_texts_without_words_score_zero(spark, model):
    scores = evaluate_on_texts(spark, EDGE_CASE_TEXTS, model.score("text"))
    assert scores[:4] == [0] * 4 and max(scores) < 0.5


def test_labels_only_insulting_sentences_of_toxic_documents(spark):
    toxic_docs = [
        (f"{generate_prose(n, 20)}. you {INSULTS[n % 3]}. {generate_prose(-n, 20)}", 1)
        for n in range(1, 60)
    ]
    near_duplicates = [
        (f"you nitwit. harmless geranium. {generate_prose(n, 2)}", 1) for n in range(15)
    ]
    sentences_df = label_sentences(
        make_training_df(
            spark,
            toxic_docs
            + near_duplicates
            + [(generate_prose(n), 0) for n in range(100, 400)],
        )
    )
    assert {row.text for row in sentences_df.where("label = 1").collect()} == {
        f"you {word}." for word in INSULTS
    }


@pytest.mark.parametrize("rows", [[], [("fine words", 0)], [(None, 1), ("", 1)]])
def test_training_without_toxic_words_flags_nothing(spark, rows):
    assert (
        evaluate_on_texts(
            spark,
            ["nitwit"],
            train_toxicity_model(make_training_df(spark, rows)).score("text"),
        )[0]
        < 0.05
    )


def test_training_without_clean_sentences_does_not_flag_unseen_words(spark):
    score_col = train_toxicity_model(make_training_df(spark, [("nitwit", 1)])).score(
        "text"
    )
    assert [
        score >= 0.7
        for score in evaluate_on_texts(spark, ["nitwit", "geranium"], score_col)
    ] == [True, False]
