"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

A text's score is the maximum over its words, so a single insult in a very long text is not averaged away.
Training therefore uses multiple-instance learning: each sentence is represented by its *witness*, its
highest-scoring word (Andrews et al., 2002). Spark finds the witnesses of all sentences, and only the
top-ranked distinct ones are passed to the solver.

To handle obfuscation, spaced-out letters are joined, punctuation inside words is removed, and the kernel
tolerates inserted letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import (
    TokenizedTexts,
    distinct,
    flat_map_texts,
    map_texts,
    text_or_empty,
)
from callboard.llm.string_kernel import KernelMachine, SubsequenceKernel
from callboard.sources.storage import materialize_as_table

_SENTENCE_BOUNDARY = r"(?<=[.!?]) |\n"
_SPACED_LETTERS = re.compile(r"(?<!\w)\w(?: \w(?!\w)){3,}")
_SPACED_LETTERS_PREFILTER = r"\S \S \S \S"
_NOT_ALPHANUMERIC = r"[^\pL\pM\pN]+"
# Longer words, as in scripts without spaces, are split into sliding windows with 50% overlap.
_LONGEST_WORD, _WINDOW = 32, 16
_STEM_LENGTHS = range(4, 10)
# A stem is a candidate if nearly all texts containing it are toxic and the association is statistically significant.
_SUSPECT_PURITY = 0.8
_SUSPECT_EVIDENCE = 5.0
_MOST_SUSPECTS = 20_000
# Only about one stem in a million reaches this log-likelihood ratio by chance.
_STRONG_EVIDENCE_THRESHOLD = 13.0
# Total weight of a toxic word's obfuscations, relative to its own. Higher values catch more, but add false positives.
_OBFUSCATION_WEIGHT = 0.5
_MAX_OBFUSCATIONS = 6
# Maps margins of -1 and +1 to scores of 0.02 and 0.98.
_SIGMOID_SLOPE = 4.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. ``max_words`` and ``landmarks`` limit the training data held on the driver.

    Attributes:
        kernel: String kernel used to compare words.
        landmarks: Size of the Nystrom basis; at most half of the landmarks are toxic words.
        max_words: Maximum number of witnesses per label that one pass sends to the solver.
        passes: Number of rounds of witness selection and model fitting.
        cost: SVM penalty (C) for a witness that violates the margin.
    """

    kernel: SubsequenceKernel = field(default_factory=SubsequenceKernel)
    landmarks: int = 768
    max_words: int = 1500
    passes: int = 3
    cost: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier."""

    machine: KernelMachine

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for the full text. Null texts and texts with no words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = _tokenize_words(texts)
            margins = self.machine.margins(words.values)
            max_margins = np.append(margins, -np.inf)[words.best(margins)]
            return pa.array((1 + np.tanh(_SIGMOID_SLOPE * max_margins / 2)) / 2)

        return map_texts(text, "double", score_batch)


def label_sentences(docs: DataFrame) -> DataFrame:
    """Derive sentence-level ``(text, label)`` rows from document-level ones.

    Every sentence in a clean document is labelled clean. A sentence in a toxic document is labelled toxic if
    it contains a stem associated with toxic documents; otherwise its label is unknown and it is dropped.
    """
    docs = materialize_as_table(docs.select("text", "label").distinct())
    toxic_docs = docs.where("label = 1")
    toxic_stems = _select_toxic_stems(_CandidateStems.among(docs), toxic_docs)
    sentence = F.explode(F.split(text_or_empty("text"), _SENTENCE_BOUNDARY)).alias(
        "text"
    )
    toxic_sentences = toxic_docs.select(sentence, "label").where(
        F.size(map_texts("text", "array<string>", toxic_stems.found_in)) > 0
    )
    return toxic_sentences.distinct().unionByName(
        docs.where("label = 0").select(sentence, "label")
    )


def _select_toxic_stems(
    candidates: _CandidateStems, toxic_docs: DataFrame
) -> _CandidateStems:
    """Keep the candidate stems that usually rank first in their documents or have strong independent evidence.

    Harmless words in a heavily duplicated toxic text also score highly, but always co-occur with the same stronger stem.
    """
    doc_stems = toxic_docs.select(
        map_texts("text", "array<string>", candidates.found_in).alias("stems")
    )
    pairs = doc_stems.selectExpr("get(stems, 0) AS strongest", "explode(stems) AS stem")
    stem_stats = (
        pairs.groupBy("stem", "strongest")
        .count()
        .groupBy("stem")
        .agg(
            F.expr(
                "sum(if(stem = strongest, count, 0)) >= greatest(2, sum(count) / 2) AS leads"
            ),
            F.expr("sum(count) - max(if(stem = strongest, 0, count)) AS unaccompanied"),
        )
        .toArrow()
    )
    indices = pc.index_in(stem_stats["stem"], candidates.stems).to_numpy()
    is_independent = stem_stats["unaccompanied"].to_numpy() >= np.maximum(
        3, candidates.clean_texts[indices]
    )
    has_strong_evidence = is_independent & (
        candidates.evidence[indices] > _STRONG_EVIDENCE_THRESHOLD
    )
    selected = np.sort(indices[stem_stats["leads"].to_numpy() | has_strong_evidence])
    return _CandidateStems(
        candidates.stems.take(selected),
        candidates.evidence[selected],
        candidates.clean_texts[selected],
    )


def train_toxicity_model(
    sentences: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train on sentence-level ``(text, label)`` rows, where 1 is toxic, 0 is clean and other labels are ignored.

    A toxic sentence's witness is the word most strongly associated with toxic sentences. Clean witnesses are
    selected in each pass by hard negative mining, using the words that the current model scores highest. If
    there are no toxic sentences, every text scores near 0.
    """
    sentences = materialize_as_table(
        sentences.where("label IN (0, 1)").select("text", "label")
    )
    score_fn = _CandidateStems.among(sentences, purity=0, evidence=0).merits
    toxic_counts = _count_top_words(
        sentences.where("label = 1"), score_fn, "sentences", config.max_words
    )
    svm = KernelMachine.untrained(config.kernel)
    clean_counts = {}
    for _ in range(config.passes if toxic_counts else 0):
        clean_counts |= _count_top_words(
            sentences.where("label = 0"), score_fn, "merit", config.max_words
        )
        svm = _fit_kernel_machine(toxic_counts, clean_counts, score_fn, config)
        score_fn = svm.margins
    return ToxicityModel(svm)


def _fit_kernel_machine(
    toxic_counts: dict[str, int],
    clean_counts: dict[str, int],
    score_fn: Callable[[pa.Array], np.ndarray],
    config: ToxicityTrainingConfig,
) -> KernelMachine:
    """Fit the SVM on witness words, each weighted by the square root of its count.

    Toxic words are augmented with proportionally weighted obfuscations, so the model generalises further
    around more frequent insults.
    """
    ranked_negatives = sorted(
        zip(-score_fn(pa.array(clean_counts, pa.string())), clean_counts)
    )
    landmarks = [
        *list(toxic_counts)[: config.landmarks // 2],
        *(word for _, word in ranked_negatives),
    ][: config.landmarks]
    examples = [(word, -1, count**0.5) for word, count in clean_counts.items()]
    for word, count in toxic_counts.items():
        weight, variants = count**0.5, _generate_obfuscations(word)
        examples += [
            (word, 1, weight),
            *(
                (variant, 1, _OBFUSCATION_WEIGHT * weight / len(variants))
                for variant in variants
            ),
        ]
    words, labels, weights = zip(*examples)
    costs = config.cost * np.array(weights)
    return KernelMachine.fit(
        config.kernel, pa.array(words), np.array(labels), costs, pa.array(landmarks)
    )


def _generate_obfuscations(word: str) -> list[str]:
    """Return variants of the word, each with an underscore inserted at one of several evenly spaced positions."""
    positions = (
        np.linspace(1, len(word) - 1, min(len(word) - 1, _MAX_OBFUSCATIONS))
        .round()
        .astype(int)
    )
    return [f"{word[:position]}_{word[position:]}" for position in positions]


def _count_top_words(
    sentences: DataFrame,
    score_fn: Callable[[pa.Array], np.ndarray],
    sort_col: str,
    limit: int,
) -> dict[str, int]:
    """Count the sentences in which each word scores highest, and return the top ``limit`` words.

    ``sort_col`` ranks the words by score (``merit``) or by sentence count (``sentences``).
    """

    def count_witnesses(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_words(batch["text"])
        scores = score_fn(words.values)
        top_codes = words.best(scores)
        codes, counts = distinct(top_codes[top_codes >= 0])
        return pa.record_batch(
            [words.values.take(codes), scores[codes], counts],
            ["word", "merit", "sentences"],
        )

    schema = "word string, merit double, sentences long"
    partial_counts = flat_map_texts(
        sentences, schema, lambda batches: map(count_witnesses, batches)
    )
    totals = partial_counts.groupBy("word").agg(
        F.max("merit").alias("merit"), F.sum("sentences").alias("sentences")
    )
    return {
        row.word: row.sentences
        for row in totals.orderBy(F.desc(sort_col), F.xxhash64("word")).take(limit)
    }


@dataclass(frozen=True)
class _CandidateStems:
    """Word prefixes associated with toxic texts, sorted by descending log-likelihood ratio (``evidence``)."""

    stems: pa.Array
    evidence: np.ndarray
    clean_texts: np.ndarray

    @staticmethod
    def among(
        texts: DataFrame,
        purity: float = _SUSPECT_PURITY,
        evidence: float = _SUSPECT_EVIDENCE,
    ) -> _CandidateStems:
        prior = texts.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)").first()[
            0
        ]
        partial_counts = flat_map_texts(
            texts, "stem string, toxic long, texts long", _count_stems
        )
        totals = partial_counts.groupBy("stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
        )
        toxic_rate = F.col("toxic") / F.col("texts")
        clean_count = F.col("texts") - F.col("toxic")
        llr = F.col("toxic") * F.log(toxic_rate / prior) + F.zeroifnull(
            clean_count * F.log((1 - toxic_rate) / (1 - prior))
        )
        is_candidate = toxic_rate >= max(purity, prior)
        candidates = totals.where(is_candidate).select(
            "stem", llr.alias("evidence"), clean_count.alias("clean")
        )
        ranked = candidates.where(F.col("evidence") > evidence).orderBy(
            F.desc("evidence"), F.desc("stem")
        )
        top_stems = ranked.limit(_MOST_SUSPECTS).toArrow()
        return _CandidateStems(
            top_stems["stem"].combine_chunks(),
            top_stems["evidence"].to_numpy(),
            top_stems["clean"].to_numpy(),
        )

    def merits(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each word's top-ranked stem, or 0 if no stem matches."""
        return np.append(self.evidence, 0.0)[self._ranks(words)]

    def found_in(self, texts: pa.Array) -> pa.Array:
        """For each text, return the top-ranked stem of each word, deduplicated and sorted by descending evidence."""
        words = _tokenize_words(texts)
        ranks = self._ranks(words.values)[words.codes]
        keys, _ = distinct((words.owners << 32 | ranks)[ranks < len(self.stems)])
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, self.stems.take(keys & 0xFFFFFFFF))

    def _ranks(self, words: pa.Array) -> np.ndarray:
        ranks = [
            pc.index_in(stems, self.stems).fill_null(len(self.stems)).to_numpy()
            for stems in _extract_stems(words)
        ]
        return np.min(ranks, axis=0)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _tokenize_words(batch["text"])
        is_toxic = batch["label"].to_numpy(zero_copy_only=False) == 1
        for prefixes in _extract_stems(words.values):
            stems = words.respelled(prefixes)
            row_indices, codes, _ = stems.frequencies()
            text_counts = np.bincount(codes, minlength=len(stems.values))
            toxic_counts = np.bincount(
                codes[is_toxic[row_indices]], minlength=len(stems.values)
            )
            yield pa.record_batch(
                [stems.values, toxic_counts, text_counts], ["stem", "toxic", "texts"]
            ).filter(text_counts > 0)


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield word prefixes for each stem length. A space marks the end of a word; words that are too short give an empty string."""
    padded = pc.binary_join_element_wise(words, " ", "")
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.less(pc.utf8_length(padded), length),
            "",
            pc.utf8_slice_codeunits(padded, 0, length),
        )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words, splitting any longer than ``_LONGEST_WORD`` into sliding windows."""
    prefilter_mask = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
    normalised = [
        _SPACED_LETTERS.sub(lambda match: match[0][::2], text)
        for text in texts.filter(prefilter_mask).to_pylist()
    ]
    words = TokenizedTexts.split(
        pc.replace_with_mask(texts, prefilter_mask, pa.array(normalised, texts.type))
    )
    words = words.respelled(
        pc.replace_substring_regex(pc.utf8_lower(words.values), _NOT_ALPHANUMERIC, "")
    )
    return words.subdivided(
        pc.greater(pc.utf8_length(words.values), _LONGEST_WORD), _sliding_windows
    )


def _sliding_windows(word: str) -> list[str]:
    return [
        word[start : start + _WINDOW]
        for start in range(0, len(word) - _WINDOW // 2, _WINDOW // 2)
    ]
