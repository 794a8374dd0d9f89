"""Skew-tolerant equi-joins that broadcast based on measured rather than estimated size.

Spark splits a skewed join partition only if both inputs come directly from a shuffle and
nothing downstream relies on the join's partitioning. The most common join here, rows against
an aggregate on the same key, meets neither condition, so one very large event would be joined
by a single task. Adding a hash of the key to the join key satisfies both conditions without
changing the result.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_KEY = "spark.callboard.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_FIELD_BYTES = 16
# Per-row overhead of a broadcast hash table: a copy of the key, headers, and mostly empty slots.
_ENTRY_BYTES = 128
# Number of concurrent semi joins that share the broadcast limit.
_CONCURRENT_BROADCAST_DIVISOR = 8
# Offsets into a key's hash that select its three bits within a Bloom filter word, and the word itself.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")
_KEY_HASH_COLUMN = "_key_hash"
_AUTO_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_broadcast_conf_lock = threading.Lock()


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant ``left.join(right, keys, how)``. Null keys never match.

    An inner join may be skewed on either side. Left joins can split only the left side, so the
    right side should have few rows per key.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched_keys}"
        )
    key_hash = F.hash(*keys)
    joined = left.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        right.withColumn(_KEY_HASH_COLUMN, key_hash), [*keys, _KEY_HASH_COLUMN], how
    )
    return joined.drop(_KEY_HASH_COLUMN)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, preserving duplicates."""
    return join_on(
        left, right.selectExpr(*keys).distinct(), keys, "left_semi"
    ).selectExpr(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right`` or contains a null."""
    return join_on(
        left, right.selectExpr(*keys).distinct(), keys, "left_anti"
    ).selectExpr(*left.columns)


def broadcast_if_small(df: DataFrame, copies: int = 1) -> DataFrame:
    """Eagerly measure ``df`` and add a broadcast hint if it fits, or a sort-merge join hint otherwise.

    Spark's size estimate ignores filters, and adaptive execution learns the true size only once
    it is already shuffling the other side. That is too late when a few minutes of calls are joined
    to years of log data. The estimate is also based on compressed file sizes and can be dozens of
    times too low, so larger inputs are hinted to use a sort-merge join, which can spill to disk.

    The limit is set by ``spark.callboard.broadcastBytes`` and applies to the total size of the hash
    tables built from ``df``. ``copies`` is the number of jobs that join it concurrently.
    """
    fits = _estimate_hash_table_bytes(df) * copies <= _get_broadcast_limit(
        df.sparkSession
    )
    return F.broadcast(df) if fits else df.hint("merge")


def semi_join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Run :func:`semi_join` on a large table, avoiding a shuffle if the keys are small enough to broadcast.

    Callers that later join on the same keys can pass ``exact=False``. If the keys are too large to
    broadcast, ``left`` is then returned unfiltered, so that it is shuffled only for the caller's join.
    """
    right_keys = right.selectExpr(*keys)
    if exact:
        return semi_join(left, broadcast_if_small(right_keys), keys)
    fits = _estimate_hash_table_bytes(right_keys) <= _get_broadcast_limit(
        left.sparkSession
    )
    return semi_join(left, F.broadcast(right_keys), keys) if fits else left


def semi_join_with_bloom_fallback(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Variant of :func:`semi_join_large` for concurrent jobs, each using a fraction of the broadcast limit.

    If the keys exceed that budget, a Bloom filter sized to the budget is broadcast instead, regardless
    of the key count. Only rows that pass the filter are shuffled, and a sort-merge join with the keys
    removes the false positives.
    """
    right_keys = right.selectExpr(*keys)
    budget_bytes = (
        _get_broadcast_limit(left.sparkSession) // _CONCURRENT_BROADCAST_DIVISOR
    )
    if _estimate_hash_table_bytes(right_keys) <= budget_bytes:
        return semi_join(left, F.broadcast(right_keys), keys)
    num_words = budget_bytes // (_ENTRY_BYTES + 2 * _FIELD_BYTES)
    candidates = (
        _apply_bloom_filter(left, right_keys, keys, num_words)
        if num_words > 0
        else left
    )
    return semi_join(candidates, right_keys.hint("merge"), keys)


def _apply_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    """Approximate :func:`semi_join` with a Bloom filter of ``num_words`` 64-bit words, allowing false positives."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, {_WORD_SHIFT}), {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return left.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    variable_width_cols = (
        name for name, dtype in df.dtypes if dtype not in _FIXED_WIDTH_TYPES
    )
    size_exprs = [f"{_ENTRY_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    size_exprs += [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


@contextmanager
def measured_broadcasts_only(
    spark: SparkSession, adaptive: bool = True
) -> Iterator[None]:
    """Temporarily apply the session's broadcast threshold to runtime sizes only, not to planner estimates.

    The planner badly underestimates a few columns selected from a compressed table or a checkpoint, so
    a job with many joins would repeatedly collect millions of keys. The settings are restored by the
    context that changed them, and they do not affect results.

    If ``adaptive`` is false, only inputs with a broadcast hint are broadcast. This suits joins of
    similarly sized inputs, where both have been shuffled by the time Spark has measured either one.
    """
    with _broadcast_conf_lock:
        threshold = spark.conf.get(_AUTO_BROADCAST_THRESHOLD_KEY)
        saved_conf = {
            key: spark.conf.get(key, None)
            for key in (_AUTO_BROADCAST_THRESHOLD_KEY, _AQE_BROADCAST_THRESHOLD_KEY)
            if threshold != "-1"
        }
        if saved_conf:
            spark.conf.set(
                _AQE_BROADCAST_THRESHOLD_KEY,
                (
                    (saved_conf[_AQE_BROADCAST_THRESHOLD_KEY] or threshold)
                    if adaptive
                    else "-1"
                ),
            )
            spark.conf.set(_AUTO_BROADCAST_THRESHOLD_KEY, "-1")
    try:
        yield
    finally:
        with _broadcast_conf_lock:
            for key, value in saved_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
