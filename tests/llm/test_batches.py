"""Tests that a row's result is independent of the other rows in its Arrow batch. All texts are synthetic."""

import random

import pytest

from callboard.llm.byte_bpe import BytePairCodec
from callboard.llm.html_text import main_text
from callboard.llm.language_id import LanguageModel
from callboard.llm.pretokens import resolve_tokenizer_file
from callboard.llm.quality import QualityTrainingConfig, train_quality_model
from callboard.llm.simhash import simhash
from callboard.llm.toxicity import ToxicityTrainingConfig, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    evaluate_on_texts,
    generate_prose,
)
from tests.support.sessions import configured

FRAGMENTS = [
    *" \n\t.'s1\x00\x85\xa0́　İßǅ漢",
    "  ",
    " n i t",
    " w i t",
    "nitwit",
    "kata ",
    "<p>",
    "</div>",
    "&",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 9))
        for seed in range(150)
    ),
]


def make_training_df(spark):
    return spark.createDataFrame(
        [("you nitwit", 1), (generate_prose(1), 0)], "text string, label int"
    ).coalesce(1)


COLUMN_BUILDERS = {
    "ids": lambda spark: BytePairCodec.load(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ).encode("text"),
    "article": lambda spark: main_text("text"),
    "language": lambda spark: LanguageModel(
        {lang: generate_prose(1, 300, lang).encode() for lang in SYLLABLES}
    ).predict("text"),
    "quality": lambda spark: train_quality_model(
        make_training_df(spark), QualityTrainingConfig(steps=20)
    ).judge("text")["score"],
    "fingerprint": lambda spark: simhash("text").cast("string"),
    "toxicity": lambda spark: train_toxicity_model(
        make_training_df(spark), ToxicityTrainingConfig(passes=1)
    ).score("text"),
}


@pytest.mark.parametrize("result", COLUMN_BUILDERS)
def test_results_are_independent_of_batch_size(spark, result):
    column = COLUMN_BUILDERS[result](spark)
    batched = evaluate_on_texts(spark, TEXTS, column)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        unbatched = evaluate_on_texts(spark, TEXTS, column)
    assert unbatched == (
        pytest.approx(batched, abs=1e-5) if isinstance(batched[0], float) else batched
    )
