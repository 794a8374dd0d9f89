"""Pass texts to Python workers as size-bounded Arrow batches and tokenize them."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays are a few dozen times larger than the input text, so Spark's batches are split further.
SLICE_BYTES = 3 << 20

PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…·、。，！？"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is less than ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_list_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts. ``keys`` must be non-negative integers."""
    sorted_keys = np.sort(keys)
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def map_text_batches(
    text: Column | str,
    return_type: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives all of a task's text slices and must produce one result per text."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts[row_slice].cast(pa.string())
            for texts in batches
            for row_slice in _slice_texts(texts)
        )

    return process_batches(text_or_empty(text))


def map_texts(
    text: Column | str, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Stateless variant of :func:`map_text_batches` that applies ``func`` to each slice independently."""
    return map_text_batches(text, return_type, lambda slices: map(func, slices))


def flat_map_texts(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``func`` to each partition's slices, producing any number of rows. ``df`` must have a ``text`` column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_texts(batch["text"])
        )

    return df.withColumn("text", text_or_empty("text")).mapInArrow(
        process_partition, schema
    )


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as token sequences, dictionary-encoded so that each distinct token is processed only once.

    Attributes:
        values: The vocabulary of distinct tokens.
        codes: The index into ``values`` of each token occurrence, concatenated across texts.
        offsets: The start offset of each text in ``codes``, followed by the end offset of the last text.
    """

    values: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode the flattened tokens of consecutive texts."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on whitespace."""
        token_lists = pc.utf8_split_whitespace(texts)
        return cls.encode(
            token_lists.flatten(),
            counts_to_offsets(token_lists.value_lengths().to_numpy()),
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token occurrence belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Map each vocabulary entry to its replacement, dropping tokens that become empty."""
        encoded = replacements.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )._without_empty()

    def subdivided(
        self, mask: pa.Array, split_func: Callable[[str], list[str]]
    ) -> TokenizedTexts:
        """Split the vocabulary entries selected by ``mask`` into subtokens using ``split_func``."""
        should_split = mask.to_numpy(zero_copy_only=False)
        if not should_split.any():
            return self
        subtokens = pa.array(
            map(split_func, self.values.filter(mask).to_pylist()),
            pa.list_(self.values.type),
        )
        unsplit_tokens = self.values.filter(pc.invert(mask))
        encoded = pa.concat_arrays(
            [unsplit_tokens, subtokens.flatten()]
        ).dictionary_encode()
        subtoken_counts = np.ones(len(should_split), np.int32)
        start_offsets = np.cumsum(~should_split) - 1
        subtoken_counts[should_split] = subtokens.value_lengths().to_numpy()
        start_offsets[should_split] = (
            len(unsplit_tokens) + subtokens.offsets.to_numpy()[:-1]
        )
        parent_indices, positions = expand_list_indices(subtoken_counts[self.codes])
        codes = encoded.indices.to_numpy()[
            start_offsets[self.codes][parent_indices] + positions
        ]
        return TokenizedTexts(
            encoded.dictionary, codes, np.searchsorted(parent_indices, self.offsets)
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as parallel arrays of text index, token code and count."""
        keys, counts = distinct(self.owners << 32 | self.codes)
        return keys >> 32, keys & 0xFFFFFFFF, counts

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the code of each text's highest-scoring token, or -1 for a text with no tokens."""
        order = np.argsort(scores, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        has_tokens = self.counts > 0
        best_codes = np.full(len(has_tokens), -1)
        best_codes[has_tokens] = order[
            np.maximum.reduceat(ranks[self.codes], self.offsets[:-1][has_tokens])
        ]
        return best_codes

    def _without_empty(self) -> TokenizedTexts:
        empty_code = self.values.index("").as_py()
        if empty_code < 0:
            return self
        is_empty = self.codes == empty_code
        num_dropped_before = np.searchsorted(np.flatnonzero(is_empty), self.offsets)
        return TokenizedTexts(
            self.values, self.codes[~is_empty], self.offsets - num_dropped_before
        )
