"""Helpers to build small test tables and compare results against reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from callboard.functions.stamps import to_stamp
from callboard.plain_sql import build_plain_sql
from callboard.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from callboard.sources.tables import Sources


def datetime_at(time_of_day: str) -> datetime:
    """Return the datetime for a time of day on the export date."""
    return datetime.fromisoformat(f"2024-01-15 {time_of_day}")


def timestamp_str_at(time_of_day: str, suffix: str = "") -> str:
    """Return the timestamp string for a time of day on the export date."""
    return to_stamp(datetime_at(time_of_day)) + suffix


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_table_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Like :func:`make_arrow_table`, but return a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def sources(spark: SparkSession, **rows_by_table: Iterable[Mapping]) -> Sources:
    """Build the four source tables. Omitted tables are empty."""
    return Sources(
        *(
            make_table_df(spark, name, *rows_by_table.get(name, ()))
            for name in SOURCE_COLUMNS
        )
    )


def write_tables(output_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every declared table as Parquet and return the directory path. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's reference SQL queries by name."""
    return run_sql(data_dir, build_plain_sql(query_name))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result's rows as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row tuple, rounding floats to 12 significant digits."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in result.columns))
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(actual: DataFrame, *expected_rows: tuple) -> None:
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    assert to_row_multiset(actual) == Counter(expected_rows)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    missing = to_row_multiset(expected) - to_row_multiset(actual)
    extra = to_row_multiset(actual) - to_row_multiset(expected)
    assert (list(missing)[:3], list(extra)[:3]) == ([], [])
