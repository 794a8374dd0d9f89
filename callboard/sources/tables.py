"""Read and write named Parquet tables in a directory, using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callboard.concurrency import map_concurrently
from callboard.operators.rows import union_by_name
from callboard.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from callboard.sources import storage

# Maximum number of salt buckets per table partition in the write shuffle.
_WRITE_SALT_BUCKETS = 16
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def validate_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatchError` if an expected column is missing or has the wrong type."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaMismatchError(f"table {name}: {'; '.join(errors)}")


@dataclass(frozen=True)
class Sources:
    """The four raw source tables of the dispatch system.

    Attributes:
        agency_event: The state of each call.
        common_event: The location of each event.
        evcom: The comment lines of events.
        un_hi: The status records of units on calls.
    """

    agency_event: DataFrame
    common_event: DataFrame
    evcom: DataFrame
    un_hi: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.agency_event.sparkSession

    def stacked(self, *columns: str) -> DataFrame:
        """Union the given common columns of all four tables, adding the source table name as ``src_table``."""
        return union_by_name(
            self[table].selectExpr(f"'{table}' AS src_table", *columns)
            for table in SOURCE_COLUMNS
        )


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as a Parquet file or directory named ``<name>.parquet``.

    Only tables created by this class can be modified, so a job whose output path accidentally
    points at its source data fails instead of overwriting it.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        The file schema is validated first because the Parquet reader fills missing columns with
        nulls. A missing ``xdts``, for example, would silently leave every call open.
        """
        validate_schema(
            name, self.spark.read.parquet(self.path(name)).schema, TABLE_SCHEMAS[name]
        )
        return self.read_as(name, TABLE_SCHEMAS[name])

    def read_as(self, name: str, schema: StructType) -> DataFrame:
        """Read any table with the given schema."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several declared tables concurrently and return them in argument order."""
        return list(map_concurrently(self.spark, names, self.read).values())

    def sources(self) -> Sources:
        """Read the four source tables."""
        return Sources(*self.read_all(*SOURCE_COLUMNS))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a declared table as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so the path can match either a single file or a directory.
        return reader.parquet(self.path(f"{{{name}}}"))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it, read back from storage."""
        df.write.mode("overwrite").parquet(self._own_path(name))
        return self.read_as(name, df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently with :meth:`write`."""
        return map_concurrently(
            self.spark, tables, lambda name: self.write(name, tables[name])
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the full table, read back from storage."""
        df.write.mode("append").parquet(self._own_path(name))
        return self.read_as(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic overwrite) and return the full table."""
        writer = _create_partitioned_writer(df, partition_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._own_path(name))
        return self.read_as(name, df.schema)

    def append_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> None:
        """Append rows to a table partitioned by ``partition_column``."""
        _create_partitioned_writer(df, partition_column).mode("append").parquet(
            self._own_path(name)
        )

    def replace_partition(
        self, name: str, df: DataFrame, partition_column: str, day: date | None
    ) -> None:
        """Overwrite a single date partition. Unlike :meth:`replace_partitions`, this can leave it empty."""
        df.write.mode("overwrite").parquet(
            f"{self._own_path(name)}/{partition_column}={day or _NULL_PARTITION}"
        )

    def _own_path(self, name: str) -> str:
        marker_path = f"{self.root}/_written/{name}"
        if not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a callboard job and is left alone"
                )
            storage.touch(self.spark, marker_path)
        return self.path(name)


def _create_partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Create a writer that salts and rebalances, so small partitions yield few files and skewed ones use many tasks."""
    salted_df = df.withColumn(
        "_share", F.pmod(F.spark_partition_id(), _WRITE_SALT_BUCKETS)
    )
    return (
        salted_df.hint("rebalance", partition_column, "_share")
        .drop("_share")
        .write.partitionBy(partition_column)
    )
