"""Tests for Merkle tree root hashes, similarity and edit detection."""

import hashlib

import pytest
from pyspark.sql import functions as F

from callboard.llm.merkle import first_edit, likeness, locate_edits, merkle_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    generate_prose,
)
from tests.support.sessions import get_physical_plan
from tests.support.tables import assert_rows_equal


def compare_tree_pairs(spark, compare_fn, *pairs):
    trees_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(merkle_tree(side).alias(side) for side in "ab")
    )
    return [
        row[0] for row in trees_df.select(compare_fn(F.col("a"), F.col("b"))).collect()
    ]


def sha256_hex(*parts):
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()


def test_root_hash_combines_section_paragraph_and_sentence_hashes(spark):
    first_section = sha256_hex(
        "section",
        sha256_hex(
            "paragraph", sha256_hex("One. ") + "5", sha256_hex("Twö.\n\n") + "6"
        ),
    )
    second_section = sha256_hex(
        "section", sha256_hex("paragraph", sha256_hex("Three") + "5")
    )
    assert evaluate_on_texts(
        spark, ["One. Twö.\n\nThree"], merkle_tree("text")["root"]
    ) == [sha256_hex("document", first_section, second_section)]


def test_roots_match_iff_texts_match_and_trees_cover_all_characters(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\n\nb",
        "b\na",
        "a\nb\n",
        "a\r\nb",
        "a. b",
        "a.  b",
        "a\nb",
        generate_prose(1, 100_000),
    ]
    trees = evaluate_on_texts(spark, texts, merkle_tree("text"))
    roots, texts = [tree.root for tree in trees], [text or "" for text in texts]
    assert list(map(roots.index, roots)) == list(map(texts.index, texts))
    char_counts = [
        sum(
            paragraph.chars
            for section in tree.sections
            for paragraph in section.paragraphs
        )
        for tree in trees
    ]
    assert char_counts == list(map(len, texts))


def test_inserting_paragraph_changes_at_most_two_sections(spark):
    lines = generate_prose(1, 5000).split("\n")
    texts = ["\n".join(lines), "\n".join([*lines[:3], "inserted", *lines[3:]])]
    old_hashes, new_hashes = evaluate_on_texts(
        spark, texts, merkle_tree("text")["sections"]["hash"]
    )
    assert len(old_hashes) > 20 and 1 <= len(set(new_hashes) - set(old_hashes)) <= 2


def test_likeness_measures_sentence_overlap(spark):
    pairs = [
        (None, ""),
        ("a. b", "a. b"),
        ("abc", "xyz"),
        ("abc", ""),
        ("abc. def", "abc. xyz"),
        ("a\nb\n", "b\na\n"),
    ]
    assert compare_tree_pairs(spark, likeness, *pairs) == pytest.approx(
        [1, 1, 0, 0, 10 / 17, 8 / 9]
    )


def test_first_edit_returns_offset_of_first_difference(spark):
    prefix = generate_prose(1, 2000) + "\n"
    pairs = [
        ("same", "same"),
        ("", "new"),
        ("a. b. c", "a. x. c"),
        ("a\n\n", "a\n\nb"),
        ("a\n\nb", "a\n\n"),
    ]
    assert compare_tree_pairs(
        spark, first_edit, *pairs, (prefix + "a. b", prefix + "a. c")
    ) == [None, 0, 3, 3, 3, len(prefix) + 3]


def test_locate_edits_returns_only_new_paragraphs(spark):
    versions = (["a\n\nb\n\nc", "same", None], ["a\n\nchanged\n\nc", "same", "", "new"])
    old_df, new_df = (
        documents(spark, texts).withColumn("tree", merkle_tree("text"))
        for texts in versions
    )
    assert_rows_equal(locate_edits(old_df, new_df), (0, 1, 0, 9), (3, 0, 0, 3))
    assert "Python" not in get_physical_plan(locate_edits(old_df, new_df))
