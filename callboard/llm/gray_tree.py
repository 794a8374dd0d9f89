"""Lower levels of the Gray-order index, searched within a single task (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. Each node covers a contiguous range of
them and stores a ``mask`` of their common bits and the ``pattern`` of those bits' values. A child's mask
is a superset of its parent's, so the distance between nodes never decreases with depth. Once two nodes
exceed the maximum Hamming distance, every pair of fingerprints below them can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from callboard.llm.batches import counts_to_offsets, expand_list_indices

_FANOUT = 4
_PAIRS_PER_BATCH = 1 << 14


class _TreeLevel(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray
    child_offsets: np.ndarray


def find_spanning_edges(
    fingerprints: np.ndarray,
    block_sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as all near-duplicate pairs between the given blocks.

    ``fingerprints`` holds the concatenated blocks, each in Gray order. Block ``left[i]`` is searched against
    block ``right[i]``, which must be the same or a later block. There are fewer edges than fingerprints.
    """
    values, value_indices = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(values))
    for left_leaves, right_leaves in _find_near_pairs(
        _build_levels(fingerprints.view(np.uint64), block_sizes),
        left,
        right,
        max_distance,
    ):
        _union(parents, value_indices[left_leaves], value_indices[right_leaves])
    parents = _find_roots(parents, np.arange(len(values)))
    has_parent = parents != np.arange(len(values))
    return values[has_parent], values[parents[has_parent]]


def _build_levels(
    fingerprints: np.ndarray, block_sizes: np.ndarray
) -> list[_TreeLevel]:
    """Build the tree levels bottom-up, from the leaves to a level with one node per block."""
    levels = [
        _TreeLevel(~np.zeros_like(fingerprints), fingerprints, np.zeros(0, np.int64))
    ]
    ones, zeros = fingerprints, ~fingerprints
    while block_sizes.max() > 1:
        parent_counts = -(-block_sizes // _FANOUT)
        block_ids, positions = expand_list_indices(parent_counts)
        starts = counts_to_offsets(block_sizes)[block_ids] + positions * _FANOUT
        child_offsets = np.append(starts, len(ones))
        ones = np.bitwise_and.reduceat(ones, starts)
        zeros = np.bitwise_and.reduceat(zeros, starts)
        block_sizes = parent_counts
        levels.append(_TreeLevel(ones | zeros, ones, child_offsets))
    return levels


def _find_near_pairs(
    levels: list[_TreeLevel], left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within ``max_distance``, searching depth-first from top-level node pairs in bounded batches."""
    *lower_levels, (masks, patterns, child_offsets) = levels
    is_near = (
        np.bitwise_count(
            (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
        )
        <= max_distance
    )
    left, right = left[is_near], right[is_near]
    if not lower_levels:
        yield left, right
        return
    left_positions, right_positions = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        left_batch = left[start : start + _PAIRS_PER_BATCH, None]
        right_batch = right[start : start + _PAIRS_PER_BATCH, None]
        left_children = child_offsets[left_batch] + left_positions
        right_children = child_offsets[right_batch] + right_positions
        is_valid = (
            (left_children < child_offsets[left_batch + 1])
            & (right_children < child_offsets[right_batch + 1])
            & (left_children <= right_children)
        )
        yield from _find_near_pairs(
            lower_levels,
            left_children[is_valid],
            right_children[is_valid],
            max_distance,
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        parents[roots] = parents[parents[roots]]
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
