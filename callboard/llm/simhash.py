"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order hierarchical index.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from callboard.llm.batches import map_texts
from callboard.llm.gray_index import find_near_duplicate_edges
from callboard.llm.rows import row_key, row_as_struct
from callboard.operators.graph import connected_components
from callboard.operators.joins import broadcast_if_small, join_on
from callboard.sources.storage import materialize_as_table

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a ``bigint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace and only A to Z are lowercased. A text shorter than ``shingle_words`` words forms a single
    shingle. Null texts and texts with no words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, "long", fingerprint_batch)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 2048,
) -> DataFrame:
    """Group near-duplicates and return ``(id, fingerprint, component_id, group_size)`` for each row.

    Rows are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the minimum id in the connected component, and ``group_size`` is its row count.
    Texts with no words are matched like any other. Sharing an id does not connect rows, so rows with null
    or duplicate ids are treated independently. ``block_size`` limits the size of a unit of work and does
    not affect the result.
    """
    hashed_df = docs.select(
        F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("fingerprint")
    )
    hashed_df = materialize_as_table(hashed_df)
    nodes = materialize_as_table(
        hashed_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, block_size)
    ).withColumnRenamed("node", "fingerprint")
    nodes = join_on(nodes, components, ["fingerprint"], "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = nodes.groupBy("component").agg(
        F.min("id").alias("component_id"), F.sum("rows").alias("group_size")
    )
    membership = join_on(
        nodes.select("fingerprint", "component"), groups, ["component"]
    )
    grouped_df = join_on(hashed_df, membership, ["fingerprint"])
    return grouped_df.select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns.

    The row with the smallest id (nulls last) is kept, with ties broken by the smallest text hash. If that
    row is repeated, only one copy is kept. Rows with no duplicates are not shuffled as long as the keys of
    the duplicate rows are small enough to broadcast.
    """
    texts = docs.select(row_key(id_col, text_col), F.col(text_col).alias("text"))
    groups = find_near_duplicate_groups(
        texts, shingle_words, max_distance, id_col="key"
    ).where("group_size > 1")
    canonical_counts = materialize_as_table(
        groups.groupBy("key").agg(
            F.expr("count_if(key = component_id) AS leading_copies")
        )
    )
    keyed_df = docs.select(row_key(id_col, text_col), row_as_struct(docs))
    joined_df = join_on(keyed_df, broadcast_if_small(canonical_counts), ["key"], "left")
    deduped_df = joined_df.where("coalesce(leading_copies, 1) = 1")
    if not canonical_counts.where("leading_copies > 1").isEmpty():
        deduped_df = deduped_df.unionByName(
            joined_df.where("leading_copies > 1").dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")
