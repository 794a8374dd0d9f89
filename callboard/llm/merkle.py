"""Merkle tree document fingerprints, built entirely from native Spark expressions.

The root hashes the sections, each section its paragraphs, and each paragraph its sentences. A paragraph
is a line plus its trailing line breaks. A section ends at a blank line or at a paragraph whose hash is below
a threshold (content-defined chunking), so inserting a paragraph leaves later sections unchanged. Every
character is hashed, so equal roots imply equal texts, and a comparison only needs to visit differing branches.

The tree schema is ``struct<root, sections: [struct<hash, paragraphs: [struct<hash, chars, sentences>]>]>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.joins import semi_join, anti_join

_PARAGRAPH_BOUNDARY = r"(?<=\n)(?=[^\r\n])"
_SENTENCE_BOUNDARY = r"(?<=[.!?] )(?!\z)"
# On average, one paragraph in eight has a hash that sorts below this value.
_SECTION_BOUNDARY_THRESHOLD = "2"
_HASH_CHARS = 64


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text. Null is treated as empty, and an empty text has one empty paragraph."""
    lines = F.split(F.coalesce(text, F.lit("")), _PARAGRAPH_BOUNDARY)
    return _let(
        _let(
            lines,
            lambda texts: _let(
                F.transform(texts, _build_paragraph_node),
                lambda nodes: _build_section_nodes(texts, nodes),
            ),
        ),
        lambda sections: F.struct(
            _hash_node("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def likeness(first: Column, second: Column) -> Column:
    """Return 1 for equal trees, otherwise the length-weighted Dice similarity of their distinct sentences (below 1)."""

    def dice_similarity(leaves: Column) -> Column:
        shared_chars = _total_chars(F.array_intersect(leaves[0], leaves[1]))
        return (
            2 * shared_chars / (_total_chars(leaves[0]) + _total_chars(leaves[1]) + 1)
        )

    leaves = F.array(
        *(
            F.array_distinct(F.flatten(_flatten_paragraphs(tree)["sentences"]))
            for tree in (first, second)
        )
    )
    return F.when(first["root"] == second["root"], 1.0).otherwise(
        _let(leaves, dice_similarity)
    )


def first_edit(old: Column, new: Column) -> Column:
    """Return the code point offset of the first sentence that differs between two trees, or null if they are equal."""

    def compute_document_offset(section_index: Column) -> Column:
        old_paragraphs, new_paragraphs = (
            F.get(tree["sections"], section_index)["paragraphs"] for tree in (old, new)
        )
        preceding_chars = _array_sum(
            F.flatten(F.slice(old["sections"], 1, section_index)["paragraphs"])["chars"]
        )
        return preceding_chars + F.zeroifnull(
            _let(
                _common_prefix_length(old_paragraphs["hash"], new_paragraphs["hash"]),
                make_offset_fn(old_paragraphs, new_paragraphs),
            )
        )

    def make_offset_fn(
        old_paragraphs: Column, new_paragraphs: Column
    ) -> Callable[[Column], Column]:
        def compute_offset_in_section(paragraph_index: Column) -> Column:
            old_sentences, new_sentences = (
                F.get(nodes, paragraph_index)["sentences"]
                for nodes in (old_paragraphs, new_paragraphs)
            )
            prefix_chars = _total_chars(
                F.slice(
                    old_sentences,
                    1,
                    _common_prefix_length(old_sentences, new_sentences),
                )
            )
            return _array_sum(
                F.slice(old_paragraphs, 1, paragraph_index)["chars"]
            ) + F.zeroifnull(prefix_chars)

        return compute_offset_in_section

    section_index = _common_prefix_length(
        old["sections"]["hash"], new["sections"]["hash"]
    )
    return F.when(
        old["root"] != new["root"], _let(section_index, compute_document_offset)
    )


def locate_edits(
    old: DataFrame, new: DataFrame, id_col: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Return ``(id, section, paragraph, chars)`` for each ``new`` paragraph missing from the same ID in ``old``.

    Section indices, and paragraph indices within a section, are 0-based. Only documents with a changed root,
    and only their new sections, are exploded. Null IDs never match. Swap the arguments to find deletions.
    """

    def explode_sections(trees_df: DataFrame) -> DataFrame:
        return trees_df.selectExpr(
            "id", "posexplode(sections) AS (section, node)"
        ).select("id", "section", "node.*")

    def explode_paragraphs(sections_df: DataFrame) -> DataFrame:
        exploded_df = sections_df.selectExpr(
            "id", "section", "posexplode(paragraphs) AS (paragraph, node)"
        )
        return exploded_df.select(
            "id", "section", "paragraph", "node.hash", "node.chars"
        )

    old_trees_df, new_trees_df = (
        df.select(F.col(id_col).alias("id"), f"{tree_col}.*") for df in (old, new)
    )
    changed_df = anti_join(new_trees_df, old_trees_df, ["id", "root"])
    old_sections_df = explode_sections(semi_join(old_trees_df, changed_df, ["id"]))
    new_sections_df = anti_join(
        explode_sections(changed_df), old_sections_df, ["id", "hash"]
    )
    edits_df = anti_join(
        explode_paragraphs(new_sections_df),
        explode_paragraphs(old_sections_df),
        ["id", "hash"],
    )
    return edits_df.select(F.col("id").alias(id_col), "section", "paragraph", "chars")


def _build_paragraph_node(text: Column) -> Column:
    # Encode each leaf as the sentence hash followed by its length, since string arrays intersect in linear time.
    leaves = F.transform(
        F.split(text, _SENTENCE_BOUNDARY),
        lambda sentence: F.concat(F.sha2(sentence, 256), F.length(sentence)),
    )
    return _let(
        leaves,
        lambda sentences: F.struct(
            _hash_node("paragraph", sentences).alias("hash"),
            F.length(text).alias("chars"),
            sentences.alias("sentences"),
        ),
    )


def _build_section_nodes(texts: Column, paragraphs: Column) -> Column:
    def section_end_or_null(text: Column, i: Column) -> Column:
        is_boundary = (
            text.endswith("\n\n")
            | text.endswith("\n\r\n")
            | (paragraphs[i]["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )
        return F.when(is_boundary | (i + 1 == F.size(texts)), i + 1)

    def build_section(start: Column, end: Column) -> Column:
        return _let(
            F.slice(paragraphs, start + 1, end - start),
            lambda children: F.struct(
                _hash_node("section", children["hash"]).alias("hash"),
                children.alias("paragraphs"),
            ),
        )

    return _let(
        F.array_compact(F.transform(texts, section_end_or_null)),
        lambda ends: F.transform(
            ends, lambda end, i: build_section(F.zeroifnull(F.get(ends, i - 1)), end)
        ),
    )


def _hash_node(level: str, children: Column) -> Column:
    return F.sha2(F.concat_ws(" ", F.lit(level), children), 256)


def _flatten_paragraphs(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, or 0 if either is null."""
    matches = F.array_append(
        F.zip_with(left, right, lambda first, second: first.eqNullSafe(second)), False
    )
    return F.zeroifnull(F.array_position(matches, False) - 1).cast("int")


def _total_chars(leaves: Column) -> Column:
    return _array_sum(
        F.transform(
            leaves, lambda leaf: F.substring(leaf, _HASH_CHARS + 1, 10).cast("int")
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
