"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from callboard.llm.gray_index import (
    gray_rank,
    find_near_duplicate_edges,
    choose_band_masks,
)
from callboard.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from callboard.operators.skew import LARGE_GROUP_CONF_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    collect_by_doc_id,
    generate_prose,
)
from tests.support.sessions import configured
from tests.support.tables import assert_rows_equal

MASK_64_BITS = (1 << 64) - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_simhash_matches_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "a b c d",
        "a b c d e",
        "ÉA éa " * 9,
        generate_prose(1),
        generate_prose(2, 70_000),
    ]
    assert evaluate_on_texts(spark, texts, simhash("text")) == list(
        map(plain_simhash, texts)
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, 1 << 62, 1 << 63, MASK_64_BITS]
    codes_df = spark.createDataFrame(
        [(signed(rank ^ rank >> 1),) for rank in ranks], "code long"
    )
    assert [
        row[0] + (1 << 63)
        for row in codes_df.select(gray_rank(F.col("code"))).collect()
    ] == ranks


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 2048), (4, 3), (2, 1), (0, 8), (9, 40)]
)
def test_index_connected_components_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = [0, MASK_64_BITS, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = set(map(signed, fingerprints))
    with configured(spark, {LARGE_GROUP_CONF_KEY: "50"}):
        fingerprints_df = spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        )
        edges = find_near_duplicate_edges(
            fingerprints_df, distance, block_size
        ).collect()
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize(("count", "trees"), [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_near_duplicates_share_a_band_at_any_corpus_size(count, trees):
    masks = choose_band_masks(count, 4, 2048)
    rng = random.Random(0)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5000)
    )
    assert len(masks) == trees and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    rows = [
        (signed(1 << high | 1 << low),) for high in range(64) for low in range(high)
    ]
    assert find_near_duplicate_edges(
        spark.createDataFrame(rows, "fingerprint long"), 4, 2048
    ).count() < 5 * len(rows)


def test_component_id_is_lowest_doc_id_in_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(n % 5, 400)} {generate_prose(n, n % 7)}"
            for n in range(60)
        ),
    ]
    fingerprints = list(map(plain_simhash, texts))
    roots = brute_force_components(
        fingerprints, brute_force_near_pairs(set(fingerprints), 4)
    )
    expected = [
        [roots[other] for other in fingerprints].index(roots[fingerprint])
        for fingerprint in fingerprints
    ]
    assert len(set(expected)) < len(set(fingerprints))
    assert (
        collect_by_doc_id(
            find_near_duplicate_groups(documents(spark, texts)), "component_id"
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d = (generate_prose(seed) for seed in range(4))
    rows = [
        (1, a, "x"),
        (1, a, "x"),
        (2, a.upper(), "y"),
        (1, b, "z"),
        (None, b, "n"),
        (None, c, "n"),
        (7, d, None),
    ]
    docs = spark.createDataFrame(
        [*rows, (8, None, "e"), (9, " ", "e")], "doc_id long, text string, key string"
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        (1, a, "x"),
        (1, b, "z"),
        (None, c, "n"),
        (7, d, None),
        (8, None, "e"),
    )
