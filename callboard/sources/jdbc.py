"""JDBC source and sink for a relational database."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CONF_PREFIX = "spark.callboard.jdbc."

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_JDBC_BATCH_SIZE = "5000"


def validate_table_name(name: str) -> str:
    """Validate and return a table name, optionally schema-qualified, so it is safe to interpolate into SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def build_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build predicates that range-partition a column's non-null values at ascending SQL literal boundaries."""
    lower_clauses = [
        f"{column} IS NOT NULL",
        *(f"{column} >= {boundary}" for boundary in boundaries),
    ]
    upper_clauses = [f" AND {column} < {boundary}" for boundary in boundaries]
    return [lower + upper for lower, upper in zip(lower_clauses, [*upper_clauses, ""])]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and the database operations used by the jobs.

    Attributes:
        url: The JDBC URL, which must be valid on every executor.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = CONF_PREFIX) -> Database:
        """Load ``url``, ``connections`` and any JDBC options from the Spark config keys under ``prefix``."""
        options = {
            key.removeprefix(prefix): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(f"set {prefix}url to the JDBC URL of the database")
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections)

    def read(
        self, table: str, schema: StructType, predicates: Sequence[str]
    ) -> DataFrame:
        """Read a table with the given schema, one partition per predicate. ``predicates`` must be disjoint."""
        options = {
            "fetchsize": _JDBC_BATCH_SIZE,
            **self.options,
            "customSchema": schema.toDDL(),
        }
        df = self.spark.read.jdbc(
            self.url,
            validate_table_name(table),
            predicates=list(predicates),
            properties=options,
        )
        return df.select(*schema.names).toDF(*schema.names)

    def read_by_range(self, table: str, schema: StructType, column: str) -> DataFrame:
        """Read a full table, partitioned into equal-width ranges of an integer column plus a partition for nulls."""
        min_value, max_value = self.numbers(
            f"SELECT MIN({column}), MAX({column}) FROM {validate_table_name(table)}"
        )
        boundaries = {
            min_value + (max_value - min_value) * i // self.connections
            for i in range(1, self.connections)
        }
        range_predicates = build_range_predicates(
            column, [str(boundary) for boundary in sorted(boundaries)]
        )
        return self.read(table, schema, [*range_predicates, f"{column} IS NULL"])

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows from the executors. Tasks commit independently, so a retry may insert duplicates."""
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            **self.options,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, validate_table_name(table), mode="append", properties=options
        )

    def execute(self, statements: Iterable[str]) -> None:
        """Execute statements atomically in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def numbers(self, query: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers, with nulls as 0."""
        with self._single_row(query) as row:
            return [
                row.getLong(i + 1) for i in range(row.getMetaData().getColumnCount())
            ]

    def now(self, table: str) -> datetime:
        """Return the database's current time in UTC. Pass any table; some dialects require a FROM clause."""
        with self._single_row(
            f"SELECT CURRENT_TIMESTAMP, COUNT(*) FROM {validate_table_name(table)} WHERE 1 = 0"
        ) as row:
            return datetime.fromtimestamp(
                row.getTimestamp(1).getTime() / 1000, timezone.utc
            )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists and is readable."""
        try:
            self.numbers(
                f"SELECT COUNT(*) FROM {validate_table_name(table)} WHERE 1 = 0"
            )
        except Py4JJavaError:
            return False
        return True

    @contextmanager
    def _single_row(self, query: str) -> Iterator[JavaObject]:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            yield result_set

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        if "driver" in self.options:
            # Register the driver so java.sql can find one supplied via --jars, as Spark's JDBC source does.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)
