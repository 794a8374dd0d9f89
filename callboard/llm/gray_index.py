"""Upper levels of the Gray-order index, built and searched with Spark. The search is exact.

Two fingerprints within Hamming distance ``d`` match exactly on at least ``k`` of ``d + k`` bands. The index
therefore has one tree per combination of ``k`` bands and value of those bands, which is the tree's root
pattern. ``k`` grows with the corpus to keep trees of unrelated fingerprints small.

Each tree's fingerprints are sorted by Gray rank and split into size-bounded blocks. Upper nodes store
the bits common to all their descendant blocks, and a node pair is pruned once those bits differ by
more than ``d``. Each remaining block pair is a unit of work, so even a very large group of
near-duplicates is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import slice_by_size
from callboard.llm.gray_tree import find_spanning_edges
from callboard.operators.joins import join_on
from callboard.operators.ordered import OrderedGroupScanner, sum_before
from callboard.sources.storage import materialize_as_table

_FANOUT_BITS = 4
_MAX_SHARED_BANDS = 3
_FINGERPRINTS_PER_BATCH = 1 << 19


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's position in the reflected Gray sequence, minus 2**63 so it sorts as a signed long."""
    shifts = F.array(*(F.lit(1 << step) for step in range(6)))
    rank = F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    masks = choose_band_masks(fingerprints_df.count(), max_distance, block_size)
    blocks_df = materialize_as_table(_build_blocks(fingerprints_df, masks, block_size))
    work_units_df = blocks_df.where("size(members) > 1").selectExpr(
        "members AS left", "slice(members, 1, 0) AS right"
    )
    max_block_id = blocks_df.agg(F.max("block")).first()[0]
    if max_block_id:
        pairs_df = _find_candidate_block_pairs(blocks_df, max_block_id, max_distance)
        for side in ("left", "right"):
            members_df = blocks_df.selectExpr(
                "tree", f"block AS {side}_node", f"members AS {side}"
            )
            pairs_df = join_on(pairs_df, members_df, ["tree", f"{side}_node"])
        work_units_df = work_units_df.unionByName(pairs_df.select("left", "right"))
    # A task's edges depend on its row order, so materialize them to avoid mixing output from different task attempts.
    return materialize_as_table(
        work_units_df.mapInArrow(
            partial(_search_block_pairs, max_distance), "a long, b long"
        )
    )


def choose_band_masks(
    num_fingerprints: int, max_distance: int, block_size: int
) -> list[int]:
    """Return a bitmask for each combination of ``k`` bands.

    ``k`` is the smallest value, up to ``_MAX_SHARED_BANDS``, for which ``num_fingerprints`` random fingerprints
    fill less than half a block per tree.
    """
    valid_band_counts = (
        k
        for k in range(1, _MAX_SHARED_BANDS)
        if 2 * num_fingerprints >> 64 * k // (max_distance + k) < block_size
    )
    num_shared_bands = next(valid_band_counts, _MAX_SHARED_BANDS)
    boundaries = [
        64 * band // (max_distance + num_shared_bands)
        for band in range(max_distance + num_shared_bands + 1)
    ]
    bands = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return [
        int(np.uint64(sum(combination)).view(np.int64))
        for combination in combinations(bands, num_shared_bands)
    ]


def _build_blocks(
    fingerprints_df: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Return ``(tree, block, members, ones, zeros)``; ``ones`` and ``zeros`` are the bits set and unset in all members."""
    mask = F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks))).alias(
        "mask"
    )
    entries_df = fingerprints_df.select(
        "fingerprint", gray_rank(F.col("fingerprint")).alias("rank"), mask
    )
    entries_df = entries_df.withColumn("pattern", F.expr("fingerprint & mask"))
    numbered_df = (
        OrderedGroupScanner.split(entries_df, ["mask", "pattern"], ["rank"])
        .with_running(place=sum_before(F.lit(1)))
        .rows
    )
    blocks_df = numbered_df.groupBy(
        "mask", "pattern", F.expr(f"place DIV {block_size} AS block")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(rank, fingerprint))).fingerprint AS members"
        ),
        F.expr("bit_and(fingerprint) AS ones"),
        F.expr("bit_and(~fingerprint) AS zeros"),
    )
    return blocks_df.selectExpr(
        "struct(mask, pattern) AS tree", "block", "members", "ones", "zeros"
    )


def _find_candidate_block_pairs(
    blocks_df: DataFrame, max_block_id: int, max_distance: int
) -> DataFrame:
    """Return ``(tree, left_node, right_node)`` for the pairs of distinct blocks that remain after top-down pruning."""
    pairs_df = blocks_df.where("block = 1").selectExpr(
        "tree", "0L AS left_node", "0L AS right_node"
    )
    for shift in reversed(range(0, max_block_id.bit_length(), _FANOUT_BITS)):
        nodes_df = blocks_df.groupBy(
            "tree", F.shiftright("block", shift).alias("node")
        ).agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros"))
        parents_df = nodes_df.groupBy(
            "tree", F.shiftright("node", _FANOUT_BITS).alias("parent")
        ).agg(F.collect_list(F.struct("node", "ones", "zeros")).alias("children"))
        for side in ("left", "right"):
            children_df = parents_df.selectExpr(
                "tree", f"parent AS {side}_node", f"children AS {side}"
            )
            pairs_df = join_on(pairs_df, children_df, ["tree", f"{side}_node"])
        pairs_df = (
            pairs_df.withColumn("left", F.explode("left"))
            .withColumn("right", F.explode("right"))
            .where("left.node <= right.node")
            .where(
                f"bit_count(left.ones & right.zeros | left.zeros & right.ones) <= {max_distance}"
            )
            .selectExpr("tree", "left.node AS left_node", "right.node AS right_node")
        )
    return pairs_df.where("left_node < right_node")


def _search_block_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each ``left`` block against its ``right`` block, or against itself if ``right`` is empty."""
    for batch in batches:
        for chunk in slice_by_size(
            batch["left"].value_lengths().to_numpy(), _FINGERPRINTS_PER_BATCH
        ):
            left_blocks = batch["left"][chunk]
            right_blocks = batch["right"][chunk]
            left_sizes = left_blocks.value_lengths().to_numpy()
            right_sizes = right_blocks.value_lengths().to_numpy()
            fingerprints = np.concatenate(
                [left_blocks.flatten().to_numpy(), right_blocks.flatten().to_numpy()]
            )
            sizes = np.concatenate([left_sizes, right_sizes[right_sizes > 0]])
            left_ids = np.arange(len(left_blocks))
            right_ids = np.where(
                right_sizes > 0,
                len(left_blocks) - 1 + np.cumsum(right_sizes > 0),
                left_ids,
            )
            yield pa.record_batch(
                list(
                    find_spanning_edges(
                        fingerprints, sizes, left_ids, right_ids, max_distance
                    )
                ),
                ["a", "b"],
            )
