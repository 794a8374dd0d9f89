"""Helpers for joining results back to their source rows, safe against null or duplicate ids and column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """Build a ``key`` struct that distinguishes texts sharing a null or duplicate id. It sorts by id, nulls last."""
    fields = (
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("hash"),
    )
    return F.struct(*fields).alias("key")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in df.columns)
    ).alias("row")
