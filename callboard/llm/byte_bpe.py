"""Byte-level BPE encoding and decoding in SQL, run by an in-memory DuckDB inside each Spark task.

Each word starts as one row per byte. Every iteration of a recursive query joins the rows to the merge
table and merges each word's leftmost lowest-rank pair, until no mergeable pair remains. Each task encodes
a distinct word once. Decoding is an ordered aggregation of the token bytes. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from callboard.llm.batches import (
    counts_to_offsets,
    slice_by_size,
    expand_list_indices,
    map_text_batches,
)
from callboard.llm.pretokens import split_pretokens

# Each row is one token of a word: its byte range, its id and the next token's id. ``choice`` bit-packs a word's
# minimum rank with the byte range of the first token in its leftmost pair; a word with no ``choice`` is finished.
# That token is dropped, the next one becomes the merged token, and the previous one has its ``next`` updated.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE steps(word, start, stop, token, next, finished) AS (
    SELECT word, start, start + 1, token, next, false FROM letters
    UNION ALL (
        WITH choices AS (
            SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS choice
            FROM steps JOIN merges ON head = token AND tail = next
            GROUP BY word
        ), chosen AS MATERIALIZED (
            SELECT word, (choice >> 32)::INT AS rank, (choice >> 16 & 65535)::INT AS low, (choice & 65535)::INT AS high
            FROM choices
        )
        SELECT word, if(start = high, low, start), stop, if(start = high, rank, token), if(stop = low, rank, next),
            rank IS NULL
        FROM steps LEFT JOIN chosen USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM low
    )
)
SELECT word, token FROM steps WHERE finished ORDER BY word, start
"""

# Eager neighbours merge with a token at a rank lower than the token's own, so that merge takes priority over
# forming further occurrences of the token.
EAGER_NEIGHBOURS_SQL = """
SELECT head AS rank, tail AS neighbour FROM merges WHERE merges.rank < head
UNION SELECT tail, head FROM merges WHERE merges.rank < tail
"""

# One merge per iteration is quadratic in word length, which is too slow for very long words. All minimum-rank pairs
# can be merged in one iteration, left to right, unless the word contains an eager neighbour of the merged token.
MERGE_ALL_MIN_RANK_PAIRS_SQL = """
WITH RECURSIVE steps(word, start, width, token, finished) AS (
    SELECT word, start, 1, token, false FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT own.word, own.start, own.width, own.token, merges.rank, own.width + next.width AS merged_width
            FROM steps own
            LEFT JOIN steps next ON next.word = own.word AND next.start = own.start + own.width
            LEFT JOIN merges ON merges.head = own.token AND merges.tail = next.token
            WHERE NOT own.finished
        ), least AS MATERIALIZED (
            SELECT word, min(rank) AS rank, arg_min(start, (rank::BIGINT << 32) + start) AS leftmost
            FROM pairs GROUP BY word
        ), interrupted AS (
            SELECT DISTINCT word, leftmost
            FROM pairs JOIN least USING (word) JOIN eager_neighbours eager ON eager.rank = least.rank
            WHERE neighbour IN (token, least.rank)
        ), chained AS (
            SELECT *, start + width - sum(width) OVER (PARTITION BY word ORDER BY start) AS chain
            FROM pairs SEMI JOIN least USING (word, rank)
        ), chosen AS MATERIALIZED (
            SELECT * FROM chained LEFT JOIN interrupted USING (word)
            WHERE interrupted.word IS NULL OR start = leftmost
            QUALIFY row_number() OVER (PARTITION BY word, chain ORDER BY start) % 2 = 1
        )
        SELECT word, start, coalesce(chosen.merged_width, pairs.width), coalesce(chosen.rank, pairs.token),
            least.rank IS NULL
        FROM pairs JOIN least USING (word) LEFT JOIN chosen USING (word, start)
        ANTI JOIN (SELECT word, start + width AS start FROM chosen) absorbed USING (word, start)
    )
)
SELECT word, token FROM steps WHERE finished ORDER BY word, start
"""

# A token may not be valid UTF-8, so its bytes are concatenated as hex strings.
DECODE_SQL = """
SELECT text, unhex(string_agg(coalesce(hex, error('unknown token id ' || token)), '' ORDER BY place)) AS bytes
FROM ids LEFT JOIN vocabulary ON rank = token GROUP BY text
"""

_LONG_WORD_BYTES = 256
_ROWS_PER_BATCH = 1 << 18
_MAX_CACHE_BYTES = 32 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE codec whose token ids are the merge ranks.

    Attributes:
        vocabulary: ``(rank, bytes)`` for every token.
        merges: ``(head, tail, rank)`` for every pair of tokens whose concatenation is also a token.
    """

    vocabulary: pa.Table
    merges: pa.Table

    @classmethod
    def load(cls, ranks_path: str | Path) -> BytePairCodec:
        """Load a ``.tiktoken`` file: one base64-encoded token per line, followed by its rank."""
        lines = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> BytePairCodec:
        """Build a codec from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[head], ranks[tail], rank)
            for head, tail, rank in splits
            if head in ranks and tail in ranks
        ]
        return cls(
            pa.table(
                {
                    "rank": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(ranks.keys(), pa.binary()),
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["head", "tail", "rank"],
            ),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, without special tokens. Null or empty text gives an empty array."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self._database() as database:
                yield from map(_Encoder(database, self.vocabulary).encode, batches)

        return map_text_batches(text, "array<int>", encode_batches)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null or empty input gives empty bytes; an unknown id fails the job."""

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self._database() as database:
                yield from (_decode(database, id_lists) for id_lists in batches)

        return decode_batches(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one process, returning a struct of the :meth:`encode` ``ids`` and ``decoded`` bytes.

        With ``packed``, the ids are serialized as little-endian uint32 bytes, the layout data loaders memory-map.
        """

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self._database() as database:
                for ids in map(_Encoder(database, self.vocabulary).encode, batches):
                    output_ids = (
                        pa.array(np.asarray(row.values, "<u4").tobytes() for row in ids)
                        if packed
                        else ids
                    )
                    yield pa.StructArray.from_arrays(
                        [output_ids, _decode(database, ids)], ["ids", "decoded"]
                    )

        return map_text_batches(
            text,
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>",
            round_trip_batches,
        )

    @contextmanager
    def _database(self) -> Iterator[duckdb.DuckDBPyConnection]:
        # Spark gives each task one core, and batches are small enough that they never spill to disk.
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            database.from_arrow(self.merges).create("merges")
            database.sql(EAGER_NEIGHBOURS_SQL).create("eager_neighbours")
            database.from_arrow(self.vocabulary).select(
                "rank, hex(bytes) AS hex"
            ).create("vocabulary")
            yield database


class _Encoder:
    """Per-task batch encoder with a size-bounded cache of encoded words."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, vocabulary: pa.Table
    ) -> None:
        tokens = vocabulary["bytes"].combine_chunks()
        ranks = vocabulary["rank"].combine_chunks()
        self._database = database
        self._byte_ranks = ranks.take(
            pc.index_in(pa.array(bytes([byte]) for byte in range(256)), tokens)
        ).to_numpy()
        # Seed the cache with the vocabulary: a word that is already a token needs no merging.
        self._words = tokens
        self._ids = pa.ListArray.from_arrays(np.arange(len(ranks) + 1), ranks)
        self._tokens = len(tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = split_pretokens(texts)
        pretoken_ids = self._ids_of(pretokens.values.cast(pa.binary())).take(
            pretokens.codes
        )
        return pa.ListArray.from_arrays(
            pretoken_ids.offsets.take(pretokens.offsets), pretoken_ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = (
                self._words[: self._tokens],
                self._ids[: self._tokens],
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        for length_mask, sql in (
            (~is_long, MERGE_LEFTMOST_PAIRS_SQL),
            (is_long, MERGE_ALL_MIN_RANK_PAIRS_SQL),
        ):
            is_uncached = length_mask & (cache_indices < 0)
            uncached = words.filter(is_uncached)
            cache_indices[is_uncached] = len(self._words) + np.arange(len(uncached))
            merged = [
                self._merge(uncached[chunk], sql)
                for chunk in slice_by_size(
                    pc.binary_length(uncached).to_numpy(), _ROWS_PER_BATCH
                )
            ]
            self._words, self._ids = pa.concat_arrays(
                [self._words, uncached]
            ), pa.concat_arrays([self._ids, *merged])
        return self._ids.take(cache_indices)

    def _merge(self, words: pa.Array, sql: str) -> pa.Array:
        word_indices, starts = expand_list_indices(pc.binary_length(words).to_numpy())
        tokens = self._byte_ranks[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0)
        columns = [
            word_indices.astype(np.int32),
            starts.astype(np.int32),
            tokens,
            next_tokens,
        ]
        self._database.register(
            "letters", pa.table(columns, ["word", "start", "token", "next"])
        )
        merged = self._database.sql(sql).to_arrow_table()
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(merged["word"])),
            merged["token"].combine_chunks(),
        )


def _decode(database: duckdb.DuckDBPyConnection, id_lists: pa.Array) -> pa.Array:
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    parts = (
        _join_tokens(database, id_lists[chunk].flatten(), counts[chunk])
        for chunk in slice_by_size(counts, _ROWS_PER_BATCH)
    )
    return pa.concat_arrays([pa.array([], pa.binary()), *parts])


def _join_tokens(
    database: duckdb.DuckDBPyConnection, ids: pa.Array, counts: np.ndarray
) -> pa.Array:
    text_indices, positions = expand_list_indices(counts)
    columns = {
        "text": text_indices.astype(np.int32),
        "place": positions.astype(np.int32),
        "token": ids,
    }
    database.register("ids", pa.table(columns))
    decoded = database.sql(DECODE_SQL).to_arrow_table()
    row_indices = pc.index_in(
        pa.array(np.arange(len(counts), dtype=np.int32)), decoded["text"]
    )
    return (
        decoded["bytes"]
        .combine_chunks()
        .take(row_indices)
        .cast(pa.binary())
        .fill_null(b"")
    )
