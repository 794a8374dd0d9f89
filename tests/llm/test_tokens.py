"""Tests for token counts and byte-level BPE against Hugging Face tokenizers and tiktoken."""

import base64
import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from callboard.llm.byte_bpe import BytePairCodec
from callboard.llm.pretokens import (
    SPLIT_PATTERN,
    split_pretokens,
    resolve_tokenizer_file,
)
from callboard.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    generate_prose,
)
from tests.support.tables import assert_rows_equal

LONG_WORDS = [
    "".join(random.Random(1).choices("abehnst", k=700)),
    "ha" * 400 + "h",
    " " * 999 + "x",
    "=" * 257,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *LONG_WORDS,
    generate_prose(1, 30_000),
    generate_prose(2, 200, "east"),
    generate_prose(3),
    generate_prose(3),
]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ast'r1.é漢 \n\t\x1c\x85  　́²") | st.text(), min_size=2, max_size=5
    )
)
def test_pretokens_match_reference_splitter(texts):
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    pretokens = split_pretokens(pa.array(texts, pa.string())[1:])
    actual = pa.ListArray.from_arrays(
        pretokens.offsets, pretokens.values.take(pretokens.codes)
    ).to_pylist()
    assert actual == [
        [match for match, _ in splitter.pre_tokenize_str(text)] for text in texts[1:]
    ]


def test_pretokens_are_independent_of_adjacent_rows():
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in product("s'1.é \n\xa0", repeat=length)
    ]
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    pretokens = split_pretokens(pa.array(texts))
    actual = pa.ListArray.from_arrays(
        pretokens.offsets, pretokens.values.take(pretokens.codes)
    ).to_pylist()
    assert actual == [
        [match for match, _ in splitter.pre_tokenize_str(text)] for text in texts
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 50, 500_000])
def test_token_counts_match_reference_for_any_broadcast_limit(spark, broadcast_rows):
    path = resolve_tokenizer_file("byte_bpe_50k.json")
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in TEXTS], add_special_tokens=False
    )
    counts_df = count_tokens(
        documents(spark, TEXTS), path, broadcast_rows=broadcast_rows
    )
    assert_rows_equal(
        counts_df,
        *(
            (n, len((text or "").encode()), len(encodings[n]))
            for n, text in enumerate(TEXTS)
        ),
    )


def test_counts_tokens_per_row_with_duplicate_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a b c"), (None, "a"), (None, None), (None, "")]
    counts_df = count_tokens(
        spark.createDataFrame(rows, "doc_id long, text string"),
        resolve_tokenizer_file("byte_bpe_50k.json"),
    )
    assert_rows_equal(
        counts_df,
        (1, 3, 2),
        (1, 3, 2),
        (1, 5, 3),
        (None, 1, 1),
        (None, 0, 0),
        (None, 0, 0),
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, ["a"]), resolve_tokenizer_file("word_bpe_49k.json")
        )


def test_token_ids_match_reference_and_round_trip(spark):
    path = resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    codec = BytePairCodec.load(path)
    reference_encode = make_reference_encoder(ranks)
    encoded_rows = evaluate_on_texts(spark, TEXTS, codec.round_trip("text"))
    assert [tuple(row) for row in encoded_rows] == [
        (reference_encode(text or ""), (text or "").encode()) for text in TEXTS
    ]
    packed_ids = evaluate_on_texts(
        spark, TEXTS[:8], codec.round_trip("text", packed=True)["ids"]
    )
    assert packed_ids == [
        b"".join(token.to_bytes(4, "little") for token in row.ids)
        for row in encoded_rows[:8]
    ]


def test_ties_merge_leftmost_pair_and_exact_vocabulary_matches_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aaaa": 258,
        b"xyz": 259,
    }
    texts = ["aaa", "aaab", "aaaaaaa", "xyz", "xyzz", "a" * 1003 + "b"]
    assert evaluate_on_texts(
        spark, texts, BytePairCodec.of(ranks).encode("text")
    ) == list(map(make_reference_encoder(ranks), texts))


def test_merge_can_enable_lower_rank_merge_in_long_words(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"cd": 256,
        b"abcd": 257,
        b"abcda": 258,
        b"ab": 259,
    }
    texts = ["abcd" * 10, "abcd" * 100, "ab" * 300]
    assert evaluate_on_texts(
        spark, texts, BytePairCodec.of(ranks).encode("text")
    ) == list(map(make_reference_encoder(ranks), texts))


@pytest.mark.parametrize("seed", range(3))
def test_long_words_match_reference_with_random_merge_ranks(spark, seed):
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(token) for n in range(2, 6) for token in product(b"ab", repeat=n)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(candidate_tokens, 45),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", k=period)) * (300 // period)
        for period in (1, 2, 3, 5, 300)
    ]
    assert evaluate_on_texts(
        spark, texts, BytePairCodec.of(ranks).encode("text")
    ) == list(map(make_reference_encoder(ranks), texts))


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    decoded_col = BytePairCodec.of({bytes([byte]): byte for byte in range(256)}).decode(
        "ids"
    )
    ids_df = spark.createDataFrame(
        [([0xC3],), ([],), (None,)], "ids array<int>"
    ).coalesce(1)
    assert_rows_equal(ids_df.select(decoded_col), (b"\xc3",), (b"",), (b"",))
    with pytest.raises(Exception, match="unknown token id 300"):
        ids_df.selectExpr("array(300) AS ids").select(decoded_col).collect()
