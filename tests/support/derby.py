"""Embedded Derby database in the Spark JVM. Needs no server or port, but works only with local sessions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from callboard.concurrency import map_concurrently
from callboard.sources.jdbc import Database

_DERBY_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "string": "VARCHAR(32672)",
}
_INDEX_COLUMNS = {"agency_event": "eid, ad_ts", "call_board": "eid, num_1, ad_ts"}


@contextmanager
def database_with(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[Database]:
    """Yield a new in-memory database with the given tables loaded and indexed, and drop it on exit."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:dispatch{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute(
        _build_create_table_sql(name, df) for name, df in tables.items()
    )
    database = Database(spark, url)
    try:
        map_concurrently(
            spark, tables, lambda name: _load_table(database, name, tables[name])
        )
        database.execute(
            f"CREATE INDEX {name}_key ON {name} ({_INDEX_COLUMNS.get(name, 'eid')})"
            for name in tables
        )
        yield database
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").execute([])


def _build_create_table_sql(table_name: str, df: DataFrame) -> str:
    column_defs = (
        f"{column} {'CLOB' if column == 'comm' else _DERBY_TYPES[dtype]}"
        for column, dtype in df.dtypes
    )
    return f"CREATE TABLE {table_name} ({', '.join(column_defs)})"


def _load_table(database: Database, table_name: str, df: DataFrame) -> None:
    # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR, so load nulls as a sentinel value.
    null_sentinel = uuid.uuid4().hex
    varchar_columns = [
        column for column, dtype in df.dtypes if dtype == "string" and column != "comm"
    ]
    database.append(table_name, df.fillna(null_sentinel, varchar_columns))
    set_clause = ", ".join(
        f"{column} = NULLIF({column}, '{null_sentinel}')" for column in varchar_columns
    )
    database.execute(
        [
            f"UPDATE {table_name} SET {set_clause} WHERE '{null_sentinel}' IN ({', '.join(varchar_columns)})"
        ]
    )
