"""Count tokens per document without materializing token ids.

BPE never merges across pre-tokens, so a document's token count is the sum of ``frequency * pieces`` over
its pre-tokens, where ``pieces`` is the number of tokens in a pre-token. Each distinct pre-token in the
corpus is tokenized once and joined to the per-document frequencies. Frequent pre-tokens would skew that
join, so they are broadcast in a size-limited lookup table and only the rare ones are shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from callboard.llm.batches import (
    TokenizedTexts,
    flat_map_texts,
    counts_to_offsets,
    text_or_empty,
)
from callboard.llm.pretokens import split_pretokens
from callboard.llm.rows import row_key
from callboard.operators.joins import join_on
from callboard.sources.storage import materialize_as_table

_MAX_BROADCAST_PRETOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_rows: int = 500_000,
) -> DataFrame:
    """Return ``(id, n_bytes, n_tokens)`` for each row, using the byte-level BPE tokenizer in a ``.json`` file.

    No special tokens are added and no truncation or padding is applied. A special token that appears in
    the text counts as one token. Null text is treated as empty. Every input row produces one output row,
    including duplicate rows and rows with null or duplicate ids. ``broadcast_rows`` limits the size of
    the broadcast table and does not affect the counts.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    special_tokens = _get_special_tokens(json.loads(tokenizer_json))
    texts = docs.select(
        row_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    pretoken_stats = materialize_as_table(
        _count_tokens_per_pretoken(texts, tokenizer_json, special_tokens)
    )
    token_totals = _sum_tokens_per_document(
        _count_pretoken_frequencies(texts, special_tokens),
        pretoken_stats,
        broadcast_rows,
    )
    byte_counts = texts.select(
        "document", F.octet_length("text").cast("long").alias("n_bytes")
    )
    return join_on(byte_counts, token_totals, ["document"]).select(
        F.col("document.id").alias(id_col), "n_bytes", "n_tokens"
    )


def _get_special_tokens(config: dict) -> list[str]:
    """Return the tokenizer's added tokens, longest first. Raise if its pre-tokenization differs from this module's."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_match_options = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_match_options
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text as it is are supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _pretokenize(texts: pa.Array, special_tokens: list[str]) -> TokenizedTexts:
    """Split texts into pre-tokens, treating each special token as a single pre-token."""
    pattern = "|".join(map(re.escape, special_tokens))
    if (
        not special_tokens
        or not pc.any(pc.match_substring_regex(texts, pattern)).as_py()
    ):
        return split_pretokens(texts)
    segments = pc.split_pattern_regex(texts, pattern)
    pretokens = split_pretokens(segments.flatten())
    starts = pretokens.offsets[segments.offsets.to_numpy()]
    special_counts = segments.value_lengths().to_numpy() - 1
    # Every special token counts as one and order does not affect the total, so use the first as a placeholder for all.
    codes = np.insert(
        pretokens.codes, np.repeat(starts[:-1], special_counts), len(pretokens.values)
    )
    return TokenizedTexts(
        pa.concat_arrays([pretokens.values, pa.array(special_tokens[:1])]),
        codes,
        starts + counts_to_offsets(special_counts),
    )


def _count_tokens_per_pretoken(
    texts: DataFrame, tokenizer_json: str, special_tokens: list[str]
) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus frequency (``uses``) and token count (``pieces``)."""

    def count_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        pretokens = _pretokenize(batch["text"], special_tokens)
        return pa.record_batch(
            [pretokens.values, np.bincount(pretokens.codes)], ["pretoken", "uses"]
        )

    def count_bpe_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        # Disable the cache: pre-tokens are distinct, and a worker would retain the cache of every task it has run.
        tokenizer.model._resize_cache(0)
        for batch in batches:
            encodings = (
                tokenizer.encode(pretoken, add_special_tokens=False)
                for pretoken in batch["text"].to_pylist()
            )
            token_counts = pa.array(map(len, encodings), pa.int32())
            yield pa.record_batch(
                [batch["text"], batch["uses"], token_counts],
                ["pretoken", "uses", "pieces"],
            )

    partial_counts = flat_map_texts(
        texts.select("text"),
        "pretoken string, uses long",
        lambda batches: map(count_occurrences, batches),
    )
    vocabulary = partial_counts.groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    return flat_map_texts(
        vocabulary.toDF("text", "uses"),
        "pretoken string, uses long, pieces int",
        count_bpe_tokens,
    )


def _count_pretoken_frequencies(
    texts: DataFrame, special_tokens: list[str]
) -> DataFrame:
    """Return ``(document, pretoken, frequency)``, plus one sentinel row with a null pre-token per input row."""

    def count_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        pretokens = _pretokenize(batch["text"], special_tokens)
        row_indices, codes, counts = pretokens.frequencies()
        starts = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        codes = np.insert(codes, starts[:-1], -1)
        counts = np.insert(counts, starts[:-1], 0)
        fields = [
            pretokens.values.take(pa.array(codes, mask=codes < 0)),
            pa.array(counts, pa.int32()),
        ]
        entries = pa.StructArray.from_arrays(fields, ["pretoken", "frequency"])
        entries_per_row = pa.ListArray.from_arrays(
            starts + np.arange(len(starts)), entries
        )
        return pa.record_batch(
            [batch["document"], entries_per_row], ["document", "entries"]
        )

    key_type = texts.schema["document"].dataType.simpleString()
    schema = (
        f"document {key_type}, entries array<struct<pretoken: string, frequency: int>>"
    )
    return flat_map_texts(
        texts, schema, lambda batches: map(count_frequencies, batches)
    ).selectExpr("document", "inline(entries)")


def _sum_tokens_per_document(
    frequencies: DataFrame, pretoken_stats: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Return ``(document, n_tokens)``. Duplicate rows share a key, so their sum is divided by the number of copies."""
    short_pretokens = pretoken_stats.where(
        F.octet_length("pretoken") <= _MAX_BROADCAST_PRETOKEN_BYTES
    )
    hot_keys = short_pretokens.where(
        F.col("uses") >= _broadcast_frequency_threshold(short_pretokens, broadcast_rows)
    ).drop("uses")
    weighted_df = frequencies.join(
        F.broadcast(hot_keys), "pretoken", "left"
    ).selectExpr(
        "document",
        "if(pieces IS NULL, coalesce(pretoken, ''), '') AS pretoken",
        "bigint(frequency) * coalesce(pieces, 1) AS weight",
        "int(pretoken IS NULL) AS copies",
    )
    partial_sums = weighted_df.groupBy("document", "pretoken").agg(
        F.sum("weight").alias("weight"), F.sum("copies").alias("copies")
    )
    # Rows already resolved by the broadcast join share an empty key that matches nothing. Salt it to avoid skew.
    salt = F.when(F.col("pretoken") == "", F.hash("document")).otherwise(0)
    lookup_df = pretoken_stats.select("pretoken", "pieces", F.lit(0).alias("lane"))
    joined_df = join_on(
        partial_sums.withColumn("lane", salt), lookup_df, ["pretoken", "lane"], "left"
    )
    return joined_df.groupBy("document").agg(
        F.expr("sum(weight * coalesce(pieces, 1)) DIV sum(copies) AS n_tokens")
    )


def _broadcast_frequency_threshold(pretoken_stats: DataFrame, row_budget: int) -> int:
    """Estimate the lowest frequency cutoff that keeps at most ``row_budget`` pre-tokens, using a log-scale histogram."""
    bins = pretoken_stats.groupBy(F.floor(8 * F.log2("uses"))).agg(
        F.max("uses").alias("uses"), F.count("*").alias("rows")
    )
    for row in sorted(bins.collect(), key=lambda row: -row.uses):
        row_budget -= row.rows
        if row_budget < 0:
            return row.uses + 1
    return 0
