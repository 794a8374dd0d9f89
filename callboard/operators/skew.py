"""Detect groups that are too large for one task, so that only they incur the cost of skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE_GROUP_CONF_KEY = "spark.callboard.largeGroupRows"

# A group is large if it exceeds the configured row threshold and is among the _MAX_LARGE_GROUPS largest.
# Any other group is either small or holds less than 1/10,000 of all rows, and is processed without splitting.
DEFAULT_LARGE_GROUP_ROWS = 1_000
_MAX_LARGE_GROUPS = 10_000


def build_large_group_predicate(
    df: DataFrame, keys: Sequence[str], row_threshold: int | None = None
) -> Column | None:
    """Eagerly count rows per group and return a predicate matching the large groups, or ``None`` if there are none.

    The predicate compares a hash of the keys, so it supports keys of any type, including nulls.
    ``row_threshold`` overrides the configured maximum row count of a small group.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    if row_threshold is None:
        row_threshold = int(
            df.sparkSession.conf.get(
                LARGE_GROUP_CONF_KEY, str(DEFAULT_LARGE_GROUP_ROWS)
            )
        )
    group_sizes = (
        df.groupBy(F.expr(f"{key_hash} AS id"))
        .count()
        .where(f"count > {row_threshold}")
    )
    large_groups = group_sizes.orderBy(F.desc("count")).take(_MAX_LARGE_GROUPS)
    return (
        F.expr(f"{key_hash} IN ({', '.join(f'{row.id}L' for row in large_groups)})")
        if large_groups
        else None
    )
