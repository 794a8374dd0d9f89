"""A gap-weighted subsequence kernel and a support vector machine (SVM) using its Nystrom approximation.

Word similarity is based on shared subsequences. Each occurrence is weighted by a factor of ``decay`` per
skipped character (Lodhi et al., 2002), so an inserted letter weakens a match without eliminating it.
The SVM is fitted in the span of a small set of landmark words (Williams and Seeger, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callboard.llm.batches import slice_by_size, expand_list_indices

_ID_BITS = 22
_GAP_BITS = 4
# Odd multipliers for hashing a subsequence, one per character position.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32
)
_WORDS_PER_BATCH = 1024
_MATCHES_PER_BATCH = 1 << 19
_MAX_NEWTON_STEPS = 30
# The intercept is fixed, so a word with no similarity to any landmark lies on the negative margin.
_BIAS = -1.0


@dataclass(frozen=True)
class SubsequenceKernel:
    """A normalised string kernel on words, each padded with a boundary character at both ends.

    Attributes:
        orders: Subsequence lengths to compare, from 2 to 6.
        decay: Weight multiplier applied per skipped character.
        most_gaps: Maximum number of characters that one occurrence may skip.
    """

    orders: tuple[int, ...] = (3, 5)
    decay: float = 0.6
    most_gaps: int = 2

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield L2-normalised hashed subsequence features as batches of sparse ``(word, subsequence, value)`` entries."""
        lengths = pc.utf8_length(words).to_numpy()
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        for length in np.unique(lengths[lengths + 2 >= min(self.orders)]):
            word_indices = np.flatnonzero(lengths == length)
            joined = "".join(padded.take(word_indices).to_numpy(zero_copy_only=False))
            code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(
                -1, length + 2
            )
            patterns = [self._patterns(length + 2, order) for order in self.orders]
            for start in range(0, len(word_indices), _WORDS_PER_BATCH):
                batch = slice(start, start + _WORDS_PER_BATCH)
                rows, ids, values = self._unit_vectors(code_points[batch], patterns)
                yield word_indices[batch][rows], ids, values

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between words and landmarks using a sparse join on subsequence id."""
        columns, ids, values = map(np.concatenate, zip(*self.features(landmarks)))
        order = np.argsort(ids)
        columns = columns[order]
        ids = ids[order]
        values = values[order]
        result = np.zeros(len(words) * len(landmarks), np.float32)
        for rows, query_ids, query_values in self.features(words):
            match_starts = np.searchsorted(ids, query_ids)
            match_counts = np.searchsorted(ids, query_ids, "right") - match_starts
            for batch in slice_by_size(match_counts, _MATCHES_PER_BATCH):
                query_indices, offsets = expand_list_indices(match_counts[batch])
                match_indices = match_starts[batch][query_indices] + offsets
                flat_indices = (
                    rows[batch][query_indices] * len(landmarks) + columns[match_indices]
                )
                np.add.at(
                    result,
                    flat_indices,
                    query_values[batch][query_indices] * values[match_indices],
                )
        return result.reshape(len(words), len(landmarks))

    def _patterns(self, length: int, order: int) -> np.ndarray:
        """Return the character positions of every allowed subsequence of size ``order`` in a string of the given length."""
        offsets = np.array(
            [
                (0, *tail)
                for tail in combinations(range(1, order + self.most_gaps), order - 1)
            ]
        )
        positions = (np.arange(length)[:, None, None] + offsets).reshape(-1, order)
        return positions[positions[:, -1] < length]

    def _unit_vectors(
        self, code_points: np.ndarray, patterns: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        char_hashes = (
            np.ascontiguousarray(code_points.T)[None] * _HASH_MULTIPLIERS[:, None, None]
        )
        char_hashes = (char_hashes ^ char_hashes >> 15) * _HASH_MULTIPLIERS[0]
        keys = []
        for positions in patterns:
            hashes = sum(char_hashes[i][column] for i, column in enumerate(positions.T))
            gaps = (np.ptp(positions, axis=1) + 1 - positions.shape[1]).astype(
                np.uint32
            )
            keys.append(hashes >> (32 - _ID_BITS) << _GAP_BITS | gaps[:, None])
        sorted_keys = np.sort(np.ascontiguousarray(np.concatenate(keys).T), axis=1)
        ids = sorted_keys >> _GAP_BITS
        is_first = np.ones(ids.shape, bool)
        is_first[:, 1:] = ids[:, 1:] != ids[:, :-1]
        decay_factors = (self.decay ** np.arange(1 << _GAP_BITS)).astype(np.float32)
        weights = decay_factors.take(sorted_keys.ravel() & (1 << _GAP_BITS) - 1)
        # Duplicate subsequences within a word are rare, so add their weights to the first occurrence.
        values = weights[is_first.ravel()]
        duplicate_indices = np.flatnonzero(~is_first)
        np.add.at(
            values,
            duplicate_indices - np.arange(1, len(duplicate_indices) + 1),
            weights[duplicate_indices],
        )
        sizes = is_first.sum(axis=1)
        norms = np.sqrt(np.add.reduceat(values**2, np.cumsum(sizes) - sizes))
        return (
            np.repeat(np.arange(len(sizes)), sizes),
            ids[is_first],
            values / np.repeat(norms, sizes),
        )


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM with the decision function ``bias + sum(coefficient * kernel(word, landmark))``.

    The sum is precomputed as one weight per subsequence, so scoring cost is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, kernel: SubsequenceKernel) -> KernelMachine:
        """Create a model with no landmarks."""
        return cls(kernel, np.zeros(0, np.uint32), np.zeros(0, np.float32))

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.Array,
    ) -> KernelMachine:
        """Fit a binary classifier on words labelled +1 or -1, within the span of the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        is_stable = eigenvalues > 1e-5 * eigenvalues[-1]
        whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
        coefficients = whitening @ _fit_linear_svm(
            kernel.matrix(words, landmarks) @ whitening, labels, costs
        )
        rows, ids, values = map(np.concatenate, zip(*kernel.features(landmarks)))
        subsequences, inverse = np.unique(ids, return_inverse=True)
        return cls(
            kernel,
            subsequences,
            np.bincount(inverse, values * coefficients[rows]).astype(np.float32),
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision function value for each word."""
        dense_weights = np.zeros(1 << _ID_BITS, np.float32)
        dense_weights[self.subsequences] = self.weights
        margins = np.full(len(words), _BIAS)
        for rows, ids, values in self.kernel.features(words):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            margins[rows[starts]] += np.add.reduceat(
                dense_weights.take(ids) * values, starts
            )
        return margins


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method; each step is a ridge regression on the margin violators."""

    def slacks(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights + _BIAS))

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slacks(weights) ** 2

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(_MAX_NEWTON_STEPS):
        is_active = slacks(weights) > 0
        scales = np.sqrt(costs[is_active]).astype(features.dtype)
        scaled = features[is_active] * scales[:, None]
        targets = scales * (labels[is_active] - _BIAS).astype(features.dtype)
        ridge_solution = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(weights)), scaled.T @ targets
        ).astype(features.dtype)
        next_weights = min(
            (
                weights + (ridge_solution - weights) / 2**halvings
                for halvings in range(10)
            ),
            key=loss,
        )
        if loss(next_weights) > 0.9999 * loss(weights):
            break
        weights = next_weights
    return weights
