"""Helpers for ranking, filtering, unioning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key in the given sort order.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles at most ``count``
    rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(f"_rank <= {count}").drop("_rank")


def flag_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate rows, adding their count as ``copies`` and flagging each key's top row with ``is_best``.

    Ranking all rows would send a hot key to a single task. Instead, the rows are unioned with the
    result of :func:`top_n_per_key` and grouped by all columns, which avoids the skew.
    """
    top_rows = top_n_per_key(df, keys, order_by)
    tagged = union_by_name(
        [df.selectExpr("*", "false AS _won"), top_rows.selectExpr("*", "true AS _won")]
    )
    return tagged.groupBy(*df.columns).agg(
        F.expr("count_if(NOT _won) AS copies"), F.expr("any(_won) AS is_best")
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows that have a null in any of the given columns."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")


def create_values_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per value, for reports that must include zero-count rows."""
    values = F.lit(list(values)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(values).alias(column))
