"""Tests for injected benchmark leaks, candidate search recall, and weighted LCS and SVD against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from callboard.llm.decontamination import (
    BenchmarkIndex,
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    fit_index,
    weighted_lcs_ratios,
)
from callboard.llm.latent_space import (
    TERMS_PER_STEP,
    Passages,
    fit_term_vectors,
    compute_idf,
    tokenize_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
)
from tests.support.tables import assert_rows_equal

BENCHMARK_ITEMS = [generate_prose(9000 + n, 12 + n % 70) for n in range(120)]


def make_benchmark_df(spark, texts=BENCHMARK_ITEMS):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def perturb_text(text, seed, replace_rate):
    """Randomly replace words with probability ``replace_rate`` and insert a few filler words."""
    rng = random.Random(seed)
    words = (
        (
            generate_prose(rng.getrandbits(30), 1, "south")
            if rng.random() < replace_rate
            else word
        )
        for word in text.split()
    )
    return " ".join(
        f"{word} well" if rng.random() < replace_rate / 3 else word for word in words
    )


def embed_in_prose(text, seed):
    return f"{generate_prose(seed, seed % 90)} {text} {generate_prose(-seed, 40)}"


def test_detects_copies_at_any_position_without_false_positives(spark):
    contaminated_texts = [embed_in_prose(BENCHMARK_ITEMS[n], n) for n in range(60)] + [
        BENCHMARK_ITEMS[60].upper(),
        f"{generate_prose(1, 60_000)} {BENCHMARK_ITEMS[61]}",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 300) for n in range(200)),
        embed_in_prose(" ".join(BENCHMARK_ITEMS[30].split()[::-1]), 3),
    ]
    result_df = find_contamination(
        documents(spark, contaminated_texts + clean_texts),
        make_benchmark_df(
            spark, [*BENCHMARK_ITEMS, None, "", "ka ki", BENCHMARK_ITEMS[0]]
        ),
    )
    assert collect_by_doc_id(result_df, "item_id") == [
        *range(62),
        *[None] * len(clean_texts),
    ]


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which river flows past the old mill town and joins the northern sea near seven granite cliffs"
    paraphrase = "which stream runs past the old mill village and meets the northern ocean by several stone cliffs"
    benchmark_df = spark.createDataFrame(
        [("q1", question, "The Wendle")], "item_id string, text string, answer string"
    )
    texts = [
        embed_in_prose(f"{paraphrase}? It is the Wendle.", 1),
        embed_in_prose(paraphrase, 2),
        embed_in_prose("the Wendle", 3),
        question,
    ]
    result_df = find_contamination(documents(spark, texts), benchmark_df).select(
        "doc_id", "contaminated", "answer_found"
    )
    assert_rows_equal(
        result_df, (0, True, True), (1, False, None), (2, False, None), (3, True, False)
    )


def test_sharded_benchmark_drops_rows_by_text_not_id(spark):
    rows = [
        (1, BENCHMARK_ITEMS[3], "a"),
        (1, BENCHMARK_ITEMS[3], "a"),
        (1, generate_prose(1), "b"),
        (None, BENCHMARK_ITEMS[8], "c"),
        (None, None, "d"),
    ]
    docs = spark.createDataFrame(
        rows + rows[2:3], "doc_id long, text string, overlap string"
    )
    assert_rows_equal(
        drop_contaminated(
            docs,
            make_benchmark_df(spark, BENCHMARK_ITEMS[:10]),
            ContaminationConfig(shard_bytes=600),
        ),
        rows[2],
        rows[2],
        rows[4],
    )


def test_candidate_search_recall_against_brute_force(spark):
    texts = [
        embed_in_prose(perturb_text(BENCHMARK_ITEMS[n], n, 0.3), n) for n in range(120)
    ]
    docs = documents(spark, texts).select("text")
    config = ContaminationConfig()
    index = fit_index(
        docs, docs, make_benchmark_df(spark).selectExpr("*", "'' AS answer"), config
    )
    doc_passages = Passages.cut(pa.array(texts), index.vocabulary)
    item_passages = index.passages

    def find_leaks(candidates):
        return {
            (
                doc_passages.owners[doc_indices[hit]],
                item_passages.owners[item_indices[hit]],
            )
            for doc_indices, item_indices in candidates
            for ratios in [
                weighted_lcs_ratios(
                    item_passages.terms(item_indices),
                    doc_passages.terms(doc_indices, 1),
                    index.weights,
                )
            ]
            for hit in np.flatnonzero(ratios >= config.copy_overlap)
        }

    all_doc_indices = np.arange(len(doc_passages.owners))
    expected = find_leaks(
        (all_doc_indices, np.full(len(all_doc_indices), i))
        for i in range(len(item_passages.owners))
    )
    assert len(expected) > 80 and len(
        find_leaks(index.candidates(doc_passages))
    ) >= 0.9 * len(expected)


def test_weighted_lcs_ratios_match_recursive_reference():
    rng = np.random.default_rng(0)
    needles = rng.integers(1, 6, (30, 7))
    haystacks = rng.integers(6, size=(30, 9))
    weights = np.arange(6.0)

    def weighted_lcs(needle, haystack):
        if not needle or not haystack:
            return 0
        match_weight = (
            weights[needle[0]] + weighted_lcs(needle[1:], haystack[1:])
            if needle[0] == haystack[0]
            else 0
        )
        return match_weight or max(
            weighted_lcs(needle[1:], haystack), weighted_lcs(needle, haystack[1:])
        )

    expected = [
        weighted_lcs(list(needle), list(haystack)) / needle.sum()
        for needle, haystack in zip(needles, haystacks)
    ]
    assert weighted_lcs_ratios(needles, haystacks, weights) == pytest.approx(expected)


def test_distributed_svd_recovers_top_singular_vectors(spark):
    vocabulary = [f"w{n}" for n in range(40)]
    rng = random.Random(0)
    doc_words = [rng.sample(vocabulary[n % 4 * 10 :][:10], 8) for n in range(200)]
    assert all(len(words) <= TERMS_PER_STEP for words in doc_words)
    texts_df = documents(spark, map(" ".join, doc_words)).selectExpr(
        "text", "1D AS emphasis"
    )
    weights = compute_idf(texts_df, pa.array(vocabulary))
    term_presence = np.array(
        [[word in words for word in vocabulary] for words in doc_words]
    )
    assert weights[1:] == pytest.approx(
        1 + np.log(201 / (1 + term_presence.sum(axis=0)))
    )

    matrix = (
        term_presence
        * weights[1:]
        / np.linalg.norm(term_presence * weights[1:], axis=1, keepdims=True)
    )
    projected = matrix @ (
        fit_term_vectors(texts_df, pa.array(vocabulary), weights, 4)[1:]
        / weights[1:, None]
    )
    expected = np.linalg.svd(matrix).U[:, :4]
    assert projected @ projected.T == pytest.approx(expected @ expected.T, abs=1e-3)


def test_vocabulary_and_latent_space_are_fit_on_all_documents(spark, monkeypatch):
    indexes = []

    def fit_index_spy(*args):
        indexes.append(fit_index(*args))
        return indexes[-1]

    monkeypatch.setattr("callboard.llm.decontamination.fit_index", fit_index_spy)
    # The two most frequent words occur only in one very long synthetic document among many short ones.
    find_contamination(
        documents(
            spark, [*(generate_prose(n, 20) for n in range(1500)), "zyx wvu " * 150_000]
        ),
        make_benchmark_df(spark),
    )
    (index,) = indexes
    assert {"zyx", "wvu"} <= set(index.vocabulary.to_pylist())
    first_vector, second_vector = Passages.cut(
        pa.array(["zyx", "wvu"]), index.vocabulary
    ).project(index.term_vectors)
    assert first_vector @ second_vector == pytest.approx(1, abs=1e-3)


def test_gram_product_matches_dense_computation():
    rng = np.random.default_rng(0)
    vocabulary = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(rng.choice([*vocabulary[:-1], "other"], size))
        for size in (0, 1, 17, 40, 20_000)
    ] + ["other"]
    passages = Passages.cut(pa.array(texts), pa.array(vocabulary))
    weights = np.append(0, 1 + rng.random(30)).astype(np.float32)
    doc_weights = rng.random(len(texts))
    basis = rng.standard_normal((31, 5), np.float32)

    step_term_matrix = (passages.steps[:, :, None] == np.arange(31)).any(
        axis=1
    ) * weights
    halves = step_term_matrix[passages.firsts], step_term_matrix[passages.firsts + 1]
    norms = np.maximum(np.linalg.norm(np.hstack(halves), axis=1), 1e-9)
    matrix = sum(halves) * (doc_weights[passages.owners] / norms)[:, None]
    assert passages.gram_product(weights, doc_weights, basis) == pytest.approx(
        matrix.T @ matrix @ basis, abs=1e-3
    )


def test_pruning_skips_most_comparisons_without_missing_leaks(monkeypatch):
    rng = np.random.default_rng(0)
    words = [f"w{n}" for n in range(5000)]
    config = ContaminationConfig(copy_overlap=0.4)
    items = [" ".join(rng.choice(words, 8 + n)) for n in range(50)]
    # Synthetic paraphrases with overlaps both above and below the threshold.
    texts = [
        " ".join([*rng.choice(words, 150), perturb_text(items[n % 50], n, 0.6)])
        for n in range(100)
    ]
    vocabulary = pa.array(words)
    weights = np.append(0, 1 + 9 * rng.random(5000)).astype(np.float32)
    item_passages = Passages.cut(pa.array(items), vocabulary)
    doc_passages = Passages.cut(pa.array(texts), vocabulary)
    doc_indices, item_indices = np.indices(
        (len(doc_passages.owners), len(item_passages.owners))
    ).reshape(2, -1)
    ratios = weighted_lcs_ratios(
        item_passages.terms(item_indices), doc_passages.terms(doc_indices, 1), weights
    )
    max_overlaps = np.zeros((100, 50))
    np.maximum.at(
        max_overlaps,
        (doc_passages.owners[doc_indices], item_passages.owners[item_indices]),
        ratios,
    )
    comparison_counts = []
    original_overlaps = BenchmarkIndex._overlaps

    def overlaps_spy(index, needles, haystacks):
        comparison_counts.append(len(needles))
        return original_overlaps(index, needles, haystacks)

    monkeypatch.setattr(BenchmarkIndex, "_overlaps", overlaps_spy)
    # A one-dimensional latent space makes every pair a candidate.
    index = BenchmarkIndex(
        vocabulary,
        weights,
        weights[:, None],
        item_passages,
        pa.array(range(50)),
        [[1]] * 50,
        config,
    )
    leaks = index.leaks_in(
        pa.record_batch({"key": range(100), "text": texts})
    ).to_pylist()
    expected = {
        pair: round(float(max_overlaps[pair]), 4)
        for pair in zip(*np.nonzero(max_overlaps >= config.copy_overlap))
    }
    assert (
        20 < len(expected) < 80
        and {(leak["key"], leak["item_id"]): leak["overlap"] for leak in leaks}
        == expected
    )
    assert sum(comparison_counts) < 0.05 * len(doc_indices)


def test_passages_match_word_tokenizer_for_all_unicode_characters():
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    # Synthetic texts that place each character before, inside and after a word.
    texts = [
        " ".join(f"{char}A{char}b{char}" for char in characters[start::64])
        for start in range(64)
    ]
    texts += [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "ends\u3000",
        "\xa0starts",
        "ends\xa0",
    ]
    words = tokenize_words(pa.array(texts))
    expected = Passages.of_terms(words.codes + 1, words.offsets)
    for string_type in (pa.string(), pa.large_string()):
        passages = Passages.cut(
            pa.array(["left out", *texts], string_type)[1:],
            words.values.cast(string_type),
        )
        assert np.array_equal(passages.steps, expected.steps) and np.array_equal(
            passages.owners, expected.owners
        )


@pytest.mark.parametrize("texts", [[], [""], ["", " ", "?!"]])
def test_texts_without_words_have_no_passages(texts):
    chunks = pa.chunked_array([[text] for text in texts], pa.string())
    passages = Passages.cut(chunks.combine_chunks(), pa.array(["", "word"]))
    assert not passages.steps.any() and passages.project(
        np.ones((3, 2), np.float32)
    ).shape == (0, 2)
