"""Diff two board snapshots for consumers that only need the changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.joins import semi_join
from callboard.operators.rows import union_by_name
from callboard.schemas import BOARD_COLUMNS, CALL_KEY
from callboard.sources.storage import materialize

_ATTRIBUTES = [column for column in BOARD_COLUMNS if column not in CALL_KEY]
_ON_ONE_BOARD_ONLY = "rows_before = 0 OR rows_after = 0"


def board_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the call keys inserted, removed or updated between two boards, using null-safe comparison.

    A key may have multiple rows. A column counts as changed if any of its values appears on only one board.
    """
    select_exprs = [f"struct({', '.join(CALL_KEY)}) AS call", *_ATTRIBUTES]
    old = before.selectExpr(*select_exprs, "1 AS rows_before", "0 AS rows_after")
    new = after.selectExpr(*select_exprs, "0 AS rows_before", "1 AS rows_after")
    row_counts = materialize(
        union_by_name([old, new])
        .groupBy("call", *_ATTRIBUTES)
        .agg(*_row_count_aggregates())
    )
    calls = row_counts.groupBy("call").agg(
        F.expr(f"any({_ON_ONE_BOARD_ONLY}) AS differs"), *_row_count_aggregates()
    )
    changed_calls = calls.where("differs")
    updates = _find_changed_columns(
        semi_join(
            row_counts, changed_calls.where(f"NOT ({_ON_ONE_BOARD_ONLY})"), ["call"]
        )
    )
    kind_expr = """CASE WHEN rows_before = 0 THEN 'inserted'
                   WHEN rows_after = 0 THEN 'removed'
                   WHEN changed_columns IS NOT NULL THEN 'updated' END AS change_kind"""
    return (
        changed_calls.join(updates, "call", "left")
        .selectExpr("call.*", kind_expr, "changed_columns", "rows_before", "rows_after")
        .where("change_kind IS NOT NULL")
    )


def _find_changed_columns(row_counts: DataFrame) -> DataFrame:
    """Unpivot the attributes and list, per call, the columns with a value that appears on only one board."""
    values_sql = ", ".join(f"string({column})" for column in _ATTRIBUTES)
    column_names = F.transform(
        F.sort_array(F.collect_set("position")),
        lambda position: F.lit(_ATTRIBUTES)[position],
    )
    return (
        row_counts.selectExpr(
            "call",
            "rows_before",
            "rows_after",
            f"posexplode(array({values_sql})) AS (position, value)",
        )
        .groupBy("call", "position", "value")
        .agg(*_row_count_aggregates())
        .where(_ON_ONE_BOARD_ONLY)
        .groupBy("call")
        .agg(F.array_join(column_names, ",").alias("changed_columns"))
    )


def _row_count_aggregates() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("rows_before", "rows_after")]
