"""Compression-based language identification.

Each language has a zstandard dictionary consisting of a raw sample of its text. A text is assigned
the language whose dictionary gives the smallest compressed size, and the prediction is rejected if
the runner-up is too close. Prediction requires no shuffle.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import PUNCTUATION, TokenizedTexts, map_text_batches
from callboard.llm.sampling import sample_texts

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, margin: double, rejected: boolean>"
)
_NON_LETTER_PATTERN = regex.compile(r"(?:\A|[^\p{L}\p{M}])\P{L}*")
# Compress in chunks; otherwise a long text would match its own content more than the dictionary.
_CHUNK_BYTES = 4096
# Without compressible padding, zstandard would store a short chunk raw, giving the same size for every language.
_PADDING = b" " * 32
# Lazy matching with a shallow search, and frames without optional fields.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 18,
    "hash_log": 16,
    "search_log": 2,
    "min_match": 4,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
# Softmax temperature: saving this many bytes makes a language e times more likely.
_BYTES_PER_NAT = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content compression dictionary per language."""

    dictionaries: dict[str, bytes]

    def predict(self, text: Column | str, min_margin: float = 0.01) -> Column:
        """Predict the language of the whole text from its letters and return a struct column.

        ``lang`` is the best match, with ties broken alphabetically, and ``score`` is its confidence
        from 0 to 1. ``margin`` is the fraction of bytes saved relative to the runner-up, and ``rejected``
        is true if it is below ``min_margin``. Null texts and texts without letters are labelled ``und``
        with score 0 and rejected, as is every text if the model has no languages.
        """
        languages = sorted(self.dictionaries)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(self.dictionaries[language]) for language in languages
            ]
            # With only one language, use compression without a dictionary as the baseline.
            compressors += [_build_compressor(b"")] * (2 - len(languages))
            for texts in batches:
                sizes = np.array(
                    [
                        _compressed_sizes(normalized_text, compressors)
                        for normalized_text in _normalize_texts(texts)
                    ]
                )
                yield _predict_languages(sizes, languages, min_margin)

        return map_text_batches(text, _PREDICTION_SCHEMA, predict_batches)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dictionary_bytes: int = 96 << 10,
    max_rows: int = 1000,
) -> LanguageModel:
    """Build a dictionary per language from rows with a non-null text and language.

    Each language's sample is capped at ``max_rows`` distinct texts and eight times ``dictionary_bytes``.
    """
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).dropna()
    texts_by_lang = defaultdict(list)
    for row in sample_texts(
        labelled_df, max_rows, 8 * dictionary_bytes, per="lang"
    ).collect():
        texts_by_lang[row.lang].append(row.text)
    dictionaries = {
        lang: _build_dictionary(sorted(texts), dictionary_bytes)
        for lang, texts in texts_by_lang.items()
    }
    return LanguageModel(
        {lang: content for lang, content in dictionaries.items() if content}
    )


def _build_dictionary(texts: list[str], max_bytes: int) -> bytes:
    """Sample distinct phrases uniformly from all texts, so that no long or repetitive text fills the dictionary."""
    words = b" ".join(_normalize_texts(pa.array(texts))).split()
    phrases = {
        b" ".join(dict.fromkeys(words[start : start + 8]))
        for start in range(0, len(words), 8)
    }
    return b" ".join(sorted(phrases, key=lambda phrase: (zlib.crc32(phrase), phrase)))[
        :max_bytes
    ]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text's words, remove non-letters, and join the words with spaces."""
    words = TokenizedTexts.split(texts)
    normalized_words = pc.utf8_trim(pc.utf8_lower(words.values), PUNCTUATION)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(normalized_words))
    cleaned = [
        _NON_LETTER_PATTERN.sub("", word)
        for word in normalized_words.filter(needs_cleaning).to_pylist()
    ]
    words = words.respelled(
        pc.replace_with_mask(
            normalized_words, needs_cleaning, pa.array(cleaned, pa.string())
        )
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, words.values.take(words.codes)), " "
    )
    return joined.cast(pa.binary()).to_pylist()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    chunks = [
        b" " + text[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]


def _predict_languages(
    sizes: np.ndarray, languages: list[str], min_margin: float
) -> pa.Array:
    best_indices = sizes[:, : max(len(languages), 1)].argmin(axis=1)
    is_best = np.arange(sizes.shape[1]) == best_indices[:, None]
    best_sizes = sizes[is_best]
    runner_up_sizes = np.where(is_best, np.inf, sizes).min(axis=1)
    has_prediction = (best_sizes > 0) & bool(languages)
    margins = (
        has_prediction
        * np.maximum(runner_up_sizes - best_sizes, 0)
        / np.maximum(runner_up_sizes, 1)
    )
    scores = has_prediction * np.exp(
        -np.logaddexp.reduce((best_sizes[:, None] - sizes) / _BYTES_PER_NAT, axis=1)
    )
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_prediction, best_indices, len(languages))
    )
    fields = [labels, scores, margins, ~has_prediction | (margins < min_margin)]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "margin", "rejected"])
