"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD (Halko et al., 2011)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import (
    PUNCTUATION,
    TokenizedTexts,
    flat_map_texts,
    counts_to_offsets,
    expand_list_indices,
)

# Sliding window stride. Passages are two steps long, so any run of TERMS_PER_STEP words fits within one passage.
TERMS_PER_STEP = 16
# Term ID for padding and out-of-vocabulary words. Its weight is zero.
PADDING_TERM = 0

_OVERSAMPLING, _POWER_ITERATIONS = 8, 2
# Random directions appended to a basis fitted on a subset, to capture structure found only in the other texts.
_OVERSAMPLING_DIMENSIONS = 16
_TERMS_PER_ROW = 32
_TASKS_PER_PARTIAL_SUM = 64
_STEPS_PER_BATCH = 256
_SLICES_PER_PARTIAL_COUNT = 8

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_MULTIBYTE_SPACES = np.array(
    [space.encode() for space in _WHITE_SPACE if not space.isascii()]
)


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into case-folded words with surrounding punctuation removed."""
    words = TokenizedTexts.split(texts)
    return words.respelled(_fold_case(pc.utf8_trim(words.values, PUNCTUATION)))


def _fold_case(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")


def _split_and_normalize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like :func:`tokenize_words` without dictionary encoding: return tokens, a word mask and per-text word offsets."""
    tokens, offsets = _split_before_whitespace(_fold_case(texts))
    tokens = pc.utf8_trim(tokens, _WHITE_SPACE + PUNCTUATION)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens, is_word, offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each whitespace character without copying; return the tokens and per-text token offsets."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data_buffer = (data_buffer or pa.py_buffer(b""))[text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    # uint8 wraps around, so one comparison tests a range: ASCII whitespace, then lead bytes of multibyte whitespace.
    is_boundary = np.append((data - 0x09 < 5) | (data - 0x1C < 5), True)
    lead_positions = np.flatnonzero((data == 0xC2) | (data - 0xE1 < 3))
    char_bytes = data.take(lead_positions[:, None] + np.arange(3), mode="clip")
    char_bytes[char_bytes[:, 0] == 0xC2, 2] = 0
    is_boundary[lead_positions] = np.isin(
        char_bytes.view("S3").ravel(), _MULTIBYTE_SPACES
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, text_offsets)


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts.

    Attributes:
        steps: Term IDs in rows of ``TERMS_PER_STEP``. Each text has its own rows, with a padding row on either side.
        firsts: The index of each passage's first row.
        owners: The index of each passage's source text.
    """

    steps: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, vocabulary: pa.Array) -> Passages:
        """Split texts into passages covering every word. Term IDs are 1-based vocabulary indices."""
        tokens, is_word, offsets = _split_and_normalize(texts)
        return cls.of_terms(
            pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()[is_word] + 1,
            offsets,
        )

    @classmethod
    def of_terms(cls, terms: np.ndarray, offsets: np.ndarray) -> Passages:
        """Build passages covering every word from concatenated term IDs and per-text offsets."""
        word_counts = np.diff(offsets)
        row_counts = -(-word_counts // TERMS_PER_STEP)
        first_rows = counts_to_offsets(row_counts + 1) + 1
        steps = np.full((first_rows[-1] + 1) * TERMS_PER_STEP, PADDING_TERM, np.int32)
        shifts = np.repeat(first_rows[:-1] * TERMS_PER_STEP - offsets[:-1], word_counts)
        steps[np.arange(len(shifts)) + shifts] = terms
        text_indices, positions = expand_list_indices(
            np.where(row_counts > 1, row_counts - 1, row_counts)
        )
        return cls(
            steps.reshape(-1, TERMS_PER_STEP),
            first_rows[text_indices] + positions,
            text_indices,
        )

    def terms(
        self, selection: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return one row of ordered term IDs per selected passage, with ``margin`` extra steps on either side."""
        rows = self.firsts[selection, None] + np.arange(-margin, 2 + margin)
        return self.steps.take(rows, axis=0).reshape(
            len(rows), (2 + 2 * margin) * TERMS_PER_STEP
        )

    def project(
        self, term_vectors: np.ndarray, selection: slice = slice(None)
    ) -> np.ndarray:
        """Embed each selected passage as the L2-normalised sum of its term vectors. A term counts once per step."""
        first_rows = self.firsts[selection]
        start, stop = (first_rows[0], first_rows[-1] + 2) if len(first_rows) else (0, 0)
        step_sums = _row_sums(
            term_vectors, _deduplicate_row_terms(self.steps[start:stop])
        )
        return _l2_normalize(
            (step_sums[:-1] + step_sums[1:]).take(first_rows - start, axis=0)
        )

    def gram_product(
        self, weights: np.ndarray, text_weights: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Compute ``A.T @ (A @ basis)``, where each row of ``A`` sums the TF-IDF rows of a passage's two steps.

        The two rows are scaled so that the L2 norm of their concatenation equals their text's ``text_weights`` entry.
        """
        terms = _deduplicate_row_terms(self.steps)
        squared_norms = np.square(weights)[terms].sum(axis=1)
        squared_norms = squared_norms[self.firsts] + squared_norms[self.firsts + 1]
        scales = np.zeros((len(terms) - 1, 1), np.float32)
        scales[self.firsts, 0] = np.square(text_weights[self.owners]) / np.maximum(
            squared_norms, 1e-12
        )
        step_sums = _row_sums(weights[:, None] * basis, terms)
        projections = step_sums[:-1] + step_sums[1:]
        projections *= scales
        # For each step, sum the projections of the two passages that cover it; the outermost rows are padding.
        np.add(projections[:-1], projections[1:], out=step_sums[1:-1])
        return weights[:, None] * _term_sums(step_sums, terms, len(weights))


def count_passage_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``passages`` containing each ``word`` of the ``text`` column. The empty word holds the total count."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, is_word, offsets = _split_and_normalize(batch["text"])
        words = TokenizedTexts.encode(tokens.filter(is_word), offsets)
        terms = _deduplicate_row_terms(
            Passages.of_terms(words.codes + 1, words.offsets).terms()
        )
        frequencies = np.bincount(terms.ravel(), minlength=len(words.values) + 1)
        frequencies[PADDING_TERM] = len(terms)
        vocabulary = pa.concat_arrays([pa.array([""], words.values.type), words.values])
        return pa.record_batch([vocabulary, frequencies], ["word", "passages"])

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while counts := list(
            map(count_batch, islice(batches, _SLICES_PER_PARTIAL_COUNT))
        ):
            totals = (
                pa.Table.from_batches(counts)
                .group_by("word", use_threads=False)
                .aggregate([("passages", "sum")])
            )
            yield from pa.table(
                {"word": totals["word"], "passages": totals["passages_sum"]}
            ).to_batches()

    partial_counts_df = flat_map_texts(
        texts.select("text"), "word string, passages long", compute_partial_counts
    )
    return partial_counts_df.groupBy("word").agg(F.sum("passages").alias("passages"))


def compute_idf(
    texts: DataFrame, vocabulary: pa.Array, counts: DataFrame | None = None
) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages of the ``text`` column.

    Pass the output of :func:`count_passage_frequencies` as ``counts`` to avoid recomputing it.
    """
    term_lookup = pa.table(
        {"word": ["", *vocabulary.to_pylist()], "term": np.arange(len(vocabulary) + 1)}
    )
    counts = count_passage_frequencies(texts) if counts is None else counts
    totals = counts.join(
        F.broadcast(texts.sparkSession.createDataFrame(term_lookup)), "word"
    ).toArrow()
    frequencies = np.zeros(len(vocabulary) + 1)
    frequencies[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    weights = 1 + np.log((1 + frequencies[PADDING_TERM]) / (1 + frequencies))
    weights[PADDING_TERM] = 0
    return weights.astype(np.float32)


def fit_term_vectors(
    texts: DataFrame,
    vocabulary: pa.Array,
    weights: np.ndarray,
    dimensions: int,
    subset_df: DataFrame | None = None,
) -> np.ndarray:
    """Fit term vectors that project passages onto the leading singular vectors of the ``(text, emphasis)`` rows.

    The matrix has one TF-IDF row of norm ``emphasis`` per passage and stays on the executors, which
    multiply it and its transpose by a thin basis. Only that basis (terms by dimensions) is collected.

    Power iterations refine the basis, using ``subset_df`` (the few highest-weight rows) if given. The singular
    vectors and values then come from the product with all rows, using the Nyström method (section 5.4).
    """
    rng = np.random.default_rng(0)
    basis = rng.standard_normal(
        (len(weights), min(dimensions + _OVERSAMPLING, len(weights))), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(
            _gram_product(
                texts if subset_df is None else subset_df, vocabulary, weights, basis
            )
        ).Q
    if subset_df is not None:
        basis = np.linalg.qr(
            np.hstack(
                [
                    basis,
                    rng.standard_normal(
                        (len(basis), _OVERSAMPLING_DIMENSIONS), np.float32
                    ),
                ]
            )
        ).Q
    sketch = _gram_product(texts, vocabulary, weights, basis)
    eigenvalues, eigenvectors = _leading_eigenpairs(basis.T @ sketch, basis.shape[1])
    nystrom_factor = sketch @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _leading_eigenpairs(
        nystrom_factor.T @ nystrom_factor, dimensions
    )
    # Downweight components shared by many passages, such as language, without amplifying those with eigenvalue below 1.
    return weights[:, None] * (
        nystrom_factor
        @ (eigenvectors / np.sqrt(eigenvalues * np.maximum(eigenvalues, 1)))
    )


def _leading_eigenpairs(
    matrix: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    top_indices = np.flatnonzero(values > 1e-5 * values.max(initial=0))[
        -max_components:
    ]
    return values[top_indices], vectors[:, top_indices]


def _gram_product(
    texts: DataFrame, vocabulary: pa.Array, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ (A @ basis)`` for passage matrix ``A``, summing term blocks per task group and then globally."""
    basis = np.ascontiguousarray(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for batch in batches:
            passages = Passages.cut(batch["text"], vocabulary)
            product += passages.gram_product(
                weights, batch["emphasis"].to_numpy(), basis
            )
        starts = range(0, len(product), _TERMS_PER_ROW)
        blocks = [product[start : start + _TERMS_PER_ROW].tobytes() for start in starts]
        yield pa.record_batch([pa.array(starts), pa.array(blocks)], ["start", "block"])

    def sum_blocks(group: pa.Table) -> pa.Table:
        total = np.sum(
            [
                np.frombuffer(block, np.float32)
                for block in sorted(group["block"].to_pylist())
            ],
            axis=0,
        )
        return pa.table({"start": group["start"][:1], "block": [total.tobytes()]})

    schema = "start long, block binary"
    task_group = F.floor(F.spark_partition_id() / _TASKS_PER_PARTIAL_SUM)
    blocks_df = flat_map_texts(texts, schema, multiply_partition).withColumn(
        "share", task_group
    )
    partial_sums_df = blocks_df.groupBy("start", "share").applyInArrow(
        sum_blocks, schema
    )
    product = np.zeros_like(basis)
    for start, block in (
        partial_sums_df.groupBy("start").applyInArrow(sum_blocks, schema).collect()
    ):
        product[start : start + _TERMS_PER_ROW] = np.frombuffer(
            block, np.float32
        ).reshape(-1, basis.shape[1])
    return product


def _row_sums(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``vectors[indices].sum(axis=1)``, given vector 0 is zero. Batch rows by padding count to skip padding."""
    indices = np.sort(indices, axis=1)
    padding_counts = (indices == 0).sum(axis=1, dtype=np.uint8)
    order = np.argsort(padding_counts, kind="stable")
    sums = np.empty((len(indices), vectors.shape[1]), vectors.dtype)
    for start in range(0, len(order), _STEPS_PER_BATCH):
        rows = order[start : start + _STEPS_PER_BATCH]
        total = vectors.take(indices[rows, -1], axis=0)
        for column in indices[rows, padding_counts[rows[0]] : -1].T:
            total += vectors.take(column, axis=0)
        sums[rows] = total
    return sums


def _term_sums(vectors: np.ndarray, terms: np.ndarray, num_terms: int) -> np.ndarray:
    """For each of ``num_terms`` terms, sum the vectors of the steps that contain it."""
    positions = np.flatnonzero(terms != PADDING_TERM)
    term_ids = terms.take(positions)
    step_indices = (
        positions[
            np.argsort(term_ids.astype(np.min_scalar_type(num_terms)), kind="stable")
        ]
        // TERMS_PER_STEP
    )
    counts = np.bincount(term_ids, minlength=num_terms)
    offsets = counts_to_offsets(counts)
    remainders = counts % _STEPS_PER_BATCH
    sums = np.zeros((num_terms, vectors.shape[1]), vectors.dtype)
    ones = np.ones(_STEPS_PER_BATCH, vectors.dtype)
    # Frequent terms fill whole batches of steps. Leftover steps are batched across terms with the same remainder.
    for remainder in np.unique(remainders[remainders > 0]):
        group_terms = np.flatnonzero(remainders == remainder)
        terms_per_batch = _STEPS_PER_BATCH // remainder
        group_steps = step_indices[offsets[group_terms, None] + np.arange(remainder)]
        for start in range(0, len(group_terms), terms_per_batch):
            sums[group_terms[start : start + terms_per_batch]] = ones[
                :remainder
            ] @ vectors.take(group_steps[start : start + terms_per_batch], axis=0)
    for term in np.flatnonzero(counts >= _STEPS_PER_BATCH):
        for batch in step_indices[
            offsets[term] + remainders[term] : offsets[term + 1]
        ].reshape(-1, _STEPS_PER_BATCH):
            sums[term] += ones @ vectors.take(batch, axis=0)
    return sums


def _deduplicate_row_terms(terms: np.ndarray) -> np.ndarray:
    sorted_terms = np.sort(terms, axis=1)
    sorted_terms[:, 1:][sorted_terms[:, 1:] == sorted_terms[:, :-1]] = PADDING_TERM
    return sorted_terms


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]
