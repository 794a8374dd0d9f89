"""Size-limited samples for model training. Rows are selected by hash, so samples are stable across runs and retries."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.batches import text_or_empty
from callboard.sources.storage import materialize_as_table

_MAX_GROUPS = 500


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(text, label)`` for the documents matching a sample of at most ``max_rows`` labelled ids.

    Null labels and null ids are ignored, and an id with multiple labels gets the maximum. The limit
    keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(sampled_labels), "id").select("text", "label")


def sample_texts(
    df: DataFrame, max_rows: int, max_bytes: int, per: str | None = None
) -> DataFrame:
    """Sample distinct rows, up to ``max_rows`` rows and ``max_bytes`` of text, stratified by ``per`` if given.

    The limits apply to each group. Selection uses only row hashes and text sizes; a text that exceeds
    the remaining byte budget is skipped, not truncated.
    """
    df = df.withColumn("text", text_or_empty("text"))
    row_hash = F.xxhash64(*df.columns)
    group = F.col(per) if per else F.lit("all")
    hashes_df = df.select(
        group.alias("group"),
        row_hash.alias("ticket"),
        F.octet_length("text").alias("bytes"),
    )
    candidates = (
        _bottom_k_per_group(hashes_df, max_rows)
        if per
        else hashes_df.distinct().orderBy("ticket").limit(max_rows)
    )
    bytes_used, sampled_hashes = Counter(), []
    for row in sorted(candidates.collect(), key=lambda row: row.ticket):
        if bytes_used[row.group] + row.bytes <= max_bytes:
            bytes_used[row.group] += row.bytes
            sampled_hashes.append(row.ticket)
    is_sampled = (
        f"_ticket IN ({', '.join(f'{value}L' for value in sampled_hashes)})"
        if sampled_hashes
        else "false"
    )
    return (
        df.withColumn("_ticket", row_hash).where(is_sampled).drop("_ticket").distinct()
    )


def _bottom_k_per_group(hashes_df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hashes (``ticket``) in each group.

    Hashes are uniformly distributed, so the group size gives an approximate cutoff. Only rows below it are ranked.
    """
    hashes_df = materialize_as_table(hashes_df.distinct())
    group_counts = hashes_df.groupBy("group").count().take(_MAX_GROUPS + 1)
    if len(group_counts) > _MAX_GROUPS:
        raise ValueError(f"cannot sample more than {_MAX_GROUPS} groups")
    if not group_counts:
        return hashes_df
    group_size = F.create_map(*(F.lit(value) for row in group_counts for value in row))[
        F.col("group")
    ]
    candidates = hashes_df.where(
        (F.col("ticket") / 2.0**64 + 0.5) * group_size <= 1.1 * max_rows + 10
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy("ticket"))
    return candidates.withColumn("place", rank).where(F.col("place") <= max_rows)
