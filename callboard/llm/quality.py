"""Text quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, and only the bag has a label. Every passage is encoded, gated
attention learns which passages determine the label, and a classifier scores their weighted mean.
The network is trained on a bounded sample featurised in Spark. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh32_intdigest

from callboard.llm.attention import GatedAttention, fit_attention
from callboard.llm.batches import (
    PUNCTUATION,
    TokenizedTexts,
    distinct,
    map_texts,
    counts_to_offsets,
    expand_list_indices,
)
from callboard.llm.sampling import sample_texts

_LENGTHS = 16
_MARKS = 4
_CASES = 5
_WORD_BUCKETS = 64
_REPEATS = 4
_NUM_FEATURES = _LENGTHS + _MARKS * _CASES + _WORD_BUCKETS + _REPEATS
_PREDICTION_SCHEMA = "struct<score: double, passages: int, key_passage: int>"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality model.

    Attributes:
        passage_words: Maximum words per passage; each text is split into passages of equal length.
        hidden: Hidden dimension of an encoded passage.
        steps: Number of gradient steps.
        max_rows: Maximum number of labelled texts in the training sample.
        max_bytes: Maximum size of the training sample in bytes.
    """

    passage_words: int = 32
    hidden: int = 24
    steps: int = 1500
    max_rows: int = 6000
    max_bytes: int = 16 << 20


@dataclass(frozen=True)
class QualityModel:
    """A trained text quality classifier."""

    network: GatedAttention
    passage_words: int

    def judge(self, text: Column | str) -> Column:
        """Return a struct with the text's ``score`` from 0 to 1, its number of ``passages`` and its ``key_passage``.

        ``key_passage`` is the index of the passage with the highest attention weight. Null texts and texts
        without words score 0 and have no passages.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts, self.passage_words)
            output = self.network.forward(features, offsets)
            starts = offsets[:-1]
            has_words = features[starts].any(axis=1)
            text_indices, positions = expand_list_indices(np.diff(offsets))
            key_passages = pa.array(
                positions[np.lexsort((-output.attention, text_indices))[starts]],
                pa.int32(),
                mask=~has_words,
            )
            passage_counts = pa.array(np.diff(offsets) * has_words, pa.int32())
            fields = [
                output.scores.astype(np.float64) * has_words,
                passage_counts,
                key_passages,
            ]
            return pa.StructArray.from_arrays(
                fields, ["score", "passages", "key_passage"]
            )

        return map_texts(text, _PREDICTION_SCHEMA, score_batch)


def train_quality_model(
    examples: DataFrame, config: QualityTrainingConfig = QualityTrainingConfig()
) -> QualityModel:
    """Train on ``(text, label)`` rows, where 1 is high quality, 0 is low quality and other labels are ignored.

    Examples are deduplicated. With no examples, every text that contains words scores 0.5.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts, config.passage_words)
        return pa.array(
            [
                bag.tobytes()
                for bag in np.split(features.astype(np.float16), offsets[1:-1])
            ],
            pa.binary(),
        )

    labelled_df = examples.where("label IN (0, 1)").select("text", "label")
    sample_df = sample_texts(labelled_df, config.max_rows, config.max_bytes)
    bags = sorted(
        sample_df.select(
            map_texts("text", "binary", encode_batch).alias("rows"), "label"
        ).collect()
    )
    features = (
        np.frombuffer(b"".join(bag.rows for bag in bags), np.float16)
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float32)
    )
    offsets = counts_to_offsets(
        np.array([len(bag.rows) // (2 * _NUM_FEATURES) for bag in bags])
    )
    labels = np.array([bag.label for bag in bags], np.float32)
    return QualityModel(
        fit_attention(features, offsets, labels, config.hidden, config.steps),
        config.passage_words,
    )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and per-text row offsets. A text without words gets one row of zeros.

    Features are the square roots of the passage's relative word frequencies by length, by case and amount of
    surrounding punctuation, and by hash bucket, followed by the square roots of its word repetition rates.
    """
    words = TokenizedTexts.split(texts)
    text_indices, positions = expand_list_indices(words.counts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    offsets = counts_to_offsets(passage_counts)
    passage_ids = (
        offsets[text_indices]
        + positions * passage_counts[text_indices] // words.counts[text_indices]
    )
    num_passages = offsets[-1]
    feature_counts = [
        np.bincount(
            passage_ids * num_classes + class_ids[words.codes],
            minlength=num_passages * num_classes,
        ).reshape(num_passages, num_classes)
        for class_ids, num_classes in _classify_words(words.values)
    ]
    passage_lengths = np.bincount(passage_ids, minlength=num_passages)
    feature_counts.append(
        passage_lengths
        - np.bincount(
            distinct(passage_ids << 32 | words.codes)[0] >> 32, minlength=num_passages
        )
    )
    feature_counts += [
        np.bincount(passage_ids[is_repeat], minlength=num_passages)
        for is_repeat in _repetition_flags(words.codes, text_indices, positions)
    ]
    frequencies = (
        np.column_stack(feature_counts).astype(np.float32)
        / np.maximum(passage_lengths, 1).astype(np.float32)[:, None]
    )
    return np.sqrt(frequencies), offsets


def _classify_words(words: pa.Array) -> list[tuple[np.ndarray, int]]:
    """Return ``(class_ids, num_classes)`` for word length, punctuation and case, and hash bucket."""
    trimmed = pc.utf8_trim(words, PUNCTUATION)
    lengths = pc.utf8_length(words).to_numpy()
    punctuation_counts = np.minimum(
        lengths - pc.utf8_length(trimmed).to_numpy(), _MARKS - 1
    )
    case_masks = (
        pc.equal(trimmed, ""),
        pc.invert(pc.utf8_is_alpha(trimmed)),
        pc.utf8_is_lower(trimmed),
        pc.utf8_is_upper(trimmed),
    )
    case_ids = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in case_masks],
        range(_CASES - 1),
        _CASES - 1,
    )
    hashes = np.fromiter(
        map(xxh32_intdigest, trimmed.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
    )
    return [
        (np.minimum(lengths, _LENGTHS - 1), _LENGTHS),
        (punctuation_counts * _CASES + case_ids, _MARKS * _CASES),
        (hashes % _WORD_BUCKETS, _WORD_BUCKETS),
    ]


def _repetition_flags(
    codes: np.ndarray, text_indices: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Return masks for words that repeat at lag 1, repeat at lag 2, or end a 4-gram seen earlier in the same text."""
    ngram_hashes = text_indices
    for lag in range(4):
        ngram_hashes = ngram_hashes * 0x2545F4914F6CDD1D + np.where(
            positions >= lag, np.roll(codes, lag), -1
        )
    is_repeated_ngram = np.ones(len(codes), bool)
    is_repeated_ngram[np.unique(ngram_hashes, return_index=True)[1]] = False
    return [
        *((codes == np.roll(codes, lag)) & (positions >= lag) for lag in (1, 2)),
        is_repeated_ngram,
    ]
