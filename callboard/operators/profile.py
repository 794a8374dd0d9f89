"""Profile every column of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.rows import create_values_df, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, empty-string, null and exact distinct counts, and its maximum string length.

    Empty strings count as null. Values are pre-aggregated before the shuffle, so a frequent value
    is shuffled only once per partition.
    """
    columns = df.columns
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    # Each row represents one distinct value of one column; all other input columns are null.
    value_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("_column"), F.count("*").alias("_rows")
    )
    value_stats = value_counts.select(
        F.col("_column").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.coalesce(*string_cols, F.lit(None).cast("string")).alias("text"),
        F.expr(" AND ".join(f"`{column}` IS NULL" for column in columns)).alias(
            "is_null"
        ),
    )
    return (
        union_by_name(
            [value_stats, create_values_df(df.sparkSession, "column_name", columns)]
        )
        .groupBy("column_name")
        .agg(
            F.expr("zeroifnull(sum(rows)) AS row_count"),
            F.expr("zeroifnull(sum(rows) FILTER (WHERE text = '')) AS emptied_count"),
            F.expr(
                "zeroifnull(sum(rows) FILTER (WHERE text = '' OR is_null)) AS null_count"
            ),
            F.expr("count_if(NOT (text <=> '' OR is_null)) AS distinct_count"),
            F.expr("max(length(text)) FILTER (WHERE text != '') AS max_chars"),
        )
    )
