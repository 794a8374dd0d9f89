"""Detect documents contaminated with verbatim or paraphrased benchmark items.

Every document passage is projected into a latent semantic space and compared with the benchmark
passages by cosine similarity. A candidate pair is a match if it has a long common subsequence, or a
shorter one with the item's answer nearby. Words are weighted by inverse document frequency (IDF) in
the corpus, so a run of stop words is not evidence of contamination.

The benchmark is the query set. It is processed in size-bounded shards, each of which costs three full
corpus scans: word frequencies, fitting the latent space and the search. No text is shuffled to find matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import flat_map_texts, text_or_empty
from callboard.llm.latent_space import (
    PADDING_TERM,
    TERMS_PER_STEP,
    Passages,
    fit_term_vectors,
    compute_idf,
    count_passage_frequencies,
    tokenize_words,
)
from callboard.llm.rows import row_key, row_as_struct
from callboard.operators.joins import broadcast_if_small, join_on
from callboard.sources.storage import materialize, materialize_as_table

_CELLS_PER_BATCH = 1 << 21
_CANDIDATES_PER_BATCH = 2048
# Slot count and entry dtype of the hash table that holds a benchmark passage's words.
_SLOTS = 512
_BIT_PER_WORD = np.dtype(f"<u{2 * TERMS_PER_STEP // 8}")
# Floating-point tolerance for summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-4
# Number of trailing words used as the answer when an item has none.
_FALLBACK_ANSWER_WORDS = 3
# Maximum distance, in steps, between a matching passage and the answer.
_ANSWER_WINDOW_STEPS = 6


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    Attributes:
        dimensions: Rank of the latent space.
        min_cosine: Minimum cosine similarity for a candidate pair; lowered for short benchmark passages.
        copy_overlap: Minimum weighted fraction of a benchmark passage that must appear in order for a match.
        paraphrase_overlap: Minimum fraction for a match when the answer is also found.
        min_words: Minimum item length. Shorter items are skipped because they can match by chance.
        common_terms: Number of most frequent corpus words added to the benchmark vocabulary.
        shard_bytes: Approximate size of the benchmark text in each shard.
    """

    dimensions: int = 192
    min_cosine: float = 0.3
    copy_overlap: float = 0.6
    paraphrase_overlap: float = 0.4
    min_words: int = 6
    common_terms: int = 8192
    shard_bytes: int = 2 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, contaminated, item_id, overlap, answer_found)`` per row, reporting the highest-overlap item.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. Null and empty texts never match on either
    side, and the last three columns are null for a clean row. Ties are broken by the lowest ``item_id``. Rows with
    null or duplicate ids are each evaluated on their own text.
    """
    matches_df = broadcast_if_small(
        _find_top_matches(docs_df, benchmark_df, config, id_col, text_col)
    )
    joined_df = join_on(
        docs_df.select(row_key(id_col, text_col)), matches_df, ["key"], "left"
    )
    contaminated = F.col("overlap").isNotNull().alias("contaminated")
    return joined_df.select(
        F.col("key.id").alias(id_col),
        contaminated,
        "item_id",
        "overlap",
        "answer_found",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    matches_df = broadcast_if_small(
        _find_top_matches(docs_df, benchmark_df, config, id_col, text_col).select("key")
    )
    return join_on(
        docs_df.select(row_key(id_col, text_col), row_as_struct(docs_df)),
        matches_df,
        ["key"],
        "left_anti",
    ).select("row.*")


def _find_top_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts_df = docs_df.select(row_key(id_col, text_col), F.col(text_col).alias("text"))
    answer = (
        F.col("answer").cast("string")
        if "answer" in benchmark_df.columns
        else F.lit(None)
    )
    items_df = benchmark_df.select(
        "item_id",
        text_or_empty("text").alias("text"),
        text_or_empty(answer).alias("answer"),
    )
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / config.shard_bytes
    )
    dtypes = {**dict(texts_df.dtypes), **dict(items_df.dtypes)}
    schema = f"key {dtypes['key']}, item_id {dtypes['item_id']}, overlap double, answer_found boolean"

    def search_shard(shard: int) -> DataFrame:
        index = fit_index(
            texts_df,
            texts_df,
            items_df.where(f"pmod(xxhash64(text), {num_shards}) = {shard}"),
            config,
        )
        return materialize_as_table(
            flat_map_texts(
                texts_df, schema, lambda batches: map(index.leaks_in, batches)
            )
        )

    matches_df = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    top_matches_df = matches_df.groupBy("key").agg(
        F.expr("min(struct(-overlap AS lack, item_id, NOT answer_found AS no)) AS leak")
    )
    return top_matches_df.selectExpr(
        "key", "leak.item_id", "-leak.lack AS overlap", "NOT leak.no AS answer_found"
    )


def fit_index(
    texts_df: DataFrame,
    background_df: DataFrame,
    items_df: DataFrame,
    config: ContaminationConfig,
) -> BenchmarkIndex:
    """Build the index for one shard of benchmark items.

    Word frequencies come from all of ``texts_df``. The latent space is fitted on the items and all of ``background_df``.
    """
    table = (
        items_df.distinct()
        .toArrow()
        .sort_by([("text", "ascending"), ("item_id", "ascending")])
    )
    table = table.filter(
        tokenize_words(table["text"].combine_chunks()).counts >= config.min_words
    )
    questions = table["text"].combine_chunks()
    answers = table["answer"].combine_chunks()
    item_words = tokenize_words(pa.concat_arrays([questions, answers]))
    counts_df = materialize_as_table(count_passage_frequencies(texts_df))
    # The empty word holds the total passage count, so it sorts first.
    top_rows = counts_df.orderBy(F.desc("passages"), "word").take(
        config.common_terms + 1
    )
    common_words = pa.array([row.word for row in top_rows[1:]], item_words.values.type)
    vocabulary = pc.unique(pa.concat_arrays([item_words.values, common_words]))
    weights = compute_idf(texts_df, vocabulary, counts_df)
    passages = Passages.cut(questions, vocabulary)
    # Cap the corpus's total weight at the benchmark's, so the latent space preserves the benchmark's directions.
    background_weight = min(
        1.0,
        math.sqrt(
            len(passages.owners) / max(top_rows[0].passages if top_rows else 0, 1)
        ),
    )
    weighted_items_df = materialize(
        items_df.select("text", F.lit(1.0).alias("emphasis"))
    )
    training_df = weighted_items_df.union(
        background_df.select("text", F.lit(background_weight))
    )
    return BenchmarkIndex(
        vocabulary,
        weights,
        fit_term_vectors(
            training_df, vocabulary, weights, config.dimensions, weighted_items_df
        ),
        passages,
        table["item_id"].combine_chunks(),
        _answer_terms(questions, answers, vocabulary),
        config,
    )


def _answer_terms(
    questions: pa.Array, answers: pa.Array, vocabulary: pa.Array
) -> list[np.ndarray]:
    def to_term_ids(texts: pa.Array) -> list[np.ndarray]:
        words = tokenize_words(texts)
        return np.split(
            pc.index_in(words.values, vocabulary).to_numpy()[words.codes] + 1,
            words.offsets[1:-1],
        )

    return [
        answer if len(answer) else question[-_FALLBACK_ANSWER_WORDS:]
        for question, answer in zip(to_term_ids(questions), to_term_ids(answers))
    ]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Self-contained index of one benchmark shard, used by each task to search its documents."""

    vocabulary: pa.Array
    weights: np.ndarray
    term_vectors: np.ndarray
    passages: Passages
    item_ids: pa.Array
    answers: list[np.ndarray]
    search: ContaminationConfig

    def leaks_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``(key, item_id, overlap, answer_found)`` for each match between a ``(key, text)`` row and an item."""
        passages = Passages.cut(batch["text"], self.vocabulary)
        best_matches = {}
        for passage_ids, query_ids in self._within_reach(passages):
            overlaps = self._overlaps(
                self.passages.terms(query_ids), passages.terms(passage_ids, margin=1)
            )
            for hit in np.flatnonzero(overlaps >= self.search.paraphrase_overlap):
                pair = (
                    passages.owners[passage_ids[hit]],
                    self.passages.owners[query_ids[hit]],
                )
                has_answer = _contains_answer(
                    passages, passage_ids[hit], self.answers[pair[1]]
                )
                if has_answer or overlaps[hit] >= self.search.copy_overlap:
                    best_matches[pair] = max(
                        best_matches.get(pair, ()),
                        (round(float(overlaps[hit]), 4), has_answer),
                    )
        row_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        overlaps, answer_found = (
            np.array(list(best_matches.values()), np.float64).reshape(-1, 2).T
        )
        columns = [
            batch["key"].take(row_indices),
            self.item_ids.take(item_indices),
            overlaps,
            answer_found > 0,
        ]
        return pa.record_batch(columns, ["key", "item_id", "overlap", "answer_found"])

    def candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (document passage, benchmark passage) pairs that meet the cosine threshold, in bounded batches."""
        batch_size = _CELLS_PER_BATCH // (len(self._queries) + 1) + 1
        for start in range(0, len(passages.owners), batch_size):
            vectors = passages.project(
                self.term_vectors, slice(start, start + batch_size)
            )
            flat_indices = np.flatnonzero(
                vectors @ self._queries.T >= self.search.min_cosine
            )
            for offset in range(0, len(flat_indices), _CANDIDATES_PER_BATCH):
                passage_ids, query_ids = np.divmod(
                    flat_indices[offset : offset + _CANDIDATES_PER_BATCH],
                    len(self._queries),
                )
                yield start + passage_ids, query_ids

    @cached_property
    def _queries(self) -> np.ndarray:
        # A short item covers only part of the document passage that contains it, which caps their cosine similarity.
        fill_ratio = (self.passages.terms() != PADDING_TERM).mean(
            axis=1, dtype=np.float32
        )
        return self.passages.project(self.term_vectors) / np.sqrt(fill_ratio)[:, None]

    @cached_property
    def _word_shares(self) -> np.ndarray:
        weights = self.weights[self.passages.terms()]
        return weights / weights.sum(axis=1, keepdims=True)

    @cached_property
    def _word_bits(self) -> np.ndarray:
        """Bitmask per benchmark passage and hash slot, marking which of the passage's words hash to that slot."""
        slots = _hash_slots(self.passages.terms())
        bits = np.zeros((len(slots), _SLOTS), _BIT_PER_WORD)
        for position, column in enumerate(slots.T):
            bits[np.arange(len(slots)), column] |= 1 << position
        return bits

    def _within_reach(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield the candidates that may share enough words to match, in bounded batches, using one lookup per word.

        Hash collisions count as shared words. This can only overestimate overlap, so there are no false negatives.
        """
        hashed_passages = replace(passages, steps=_hash_slots(passages.steps))
        pending = np.empty((2, 0), np.int64)
        for passage_ids, query_ids in self.candidates(passages):
            flat_indices = hashed_passages.terms(passage_ids, margin=1)
            flat_indices += query_ids[:, None] * _SLOTS
            bits = np.bitwise_or.reduce(
                self._word_bits.take(flat_indices), axis=1, keepdims=True
            )
            is_shared = np.unpackbits(
                bits.astype(_BIT_PER_WORD).view(np.uint8), axis=1, bitorder="little"
            )
            upper_bounds = np.einsum(
                "ij,ij->i",
                self._word_shares.take(query_ids, axis=0),
                is_shared.astype(np.float32),
            )
            meets_threshold = (
                upper_bounds >= self.search.paraphrase_overlap - _ROUNDING_TOLERANCE
            )
            pending = np.hstack(
                [pending, [passage_ids[meets_threshold], query_ids[meets_threshold]]]
            )
            if pending.shape[1] >= _CANDIDATES_PER_BATCH:
                yield pending
                pending = pending[:, :0]
        yield pending

    def _overlaps(self, query_terms: np.ndarray, doc_terms: np.ndarray) -> np.ndarray:
        """Return weighted LCS ratios, or the bag-of-words overlap where that is already below the threshold."""
        weights = self.weights[query_terms]
        is_shared = (query_terms[:, :, None] == doc_terms[:, None, :]).any(axis=2)
        overlaps = (weights * is_shared).sum(axis=1) / weights.sum(axis=1)
        meets_threshold = overlaps >= self.search.paraphrase_overlap
        overlaps[meets_threshold] = weighted_lcs_ratios(
            query_terms[meets_threshold], doc_terms[meets_threshold], self.weights
        )
        return overlaps


def weighted_lcs_ratios(
    query_terms: np.ndarray, doc_terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row pair's weighted longest common subsequence (LCS) as a fraction of the query's total weight."""
    doc_terms = np.ascontiguousarray(doc_terms.T)
    scores = np.zeros((len(doc_terms) + 1, len(query_terms)), weights.dtype)
    for terms in query_terms.T:
        scores[1:] = np.maximum.accumulate(
            np.maximum(
                scores[1:], (scores[:-1] + weights[terms]) * (doc_terms == terms)
            )
        )
    return scores[-1] / weights[query_terms].sum(axis=1)


def _hash_slots(terms: np.ndarray) -> np.ndarray:
    return (terms % _SLOTS).astype(np.intp)


def _contains_answer(passages: Passages, passage_id: int, answer: np.ndarray) -> bool:
    """Return whether the answer appears verbatim near the passage, within the same document."""
    first, last = np.searchsorted(
        passages.owners, passages.owners[passage_id] + np.arange(2)
    ) - [0, 1]
    start, stop = passages.firsts[
        [
            max(first, passage_id - _ANSWER_WINDOW_STEPS),
            min(last, passage_id + _ANSWER_WINDOW_STEPS),
        ]
    ]
    nearby_terms = np.append(
        passages.steps[start : stop + 2], np.full(len(answer), PADDING_TERM)
    )
    return bool(
        (np.lib.stride_tricks.sliding_window_view(nearby_terms, len(answer)) == answer)
        .all(axis=1)
        .any()
    )
