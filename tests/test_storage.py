"""Test table folders, snapshots and shared storage."""

import logging
from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callboard import TableFolder
from callboard.concurrency import run_concurrently
from callboard.sources import storage
from callboard.sources.tables import SchemaMismatchError
from tests.support.rows import make_call
from tests.support.tables import (
    make_arrow_table,
    datetime_at,
    sources,
    make_table_df,
    write_tables,
)

BEFORE_NOON = datetime_at("11:58:00")


def numbers(snapshot):
    return snapshot.poll_at, sorted(row.num_1 for row in snapshot.rows.collect())


def inject_task_failure(df, column):
    return df.repartition(2).withColumn(
        column, F.when(F.isnotnull(column), F.raise_error("disk on fire"))
    )


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    calls = (
        make_arrow_table("agency_event", [])
        .drop(["xdts", "esz"])
        .append_column("esz", pa.array([], pa.string()))
    )
    pq.write_table(calls, tmp_path / "agency_event.parquet")
    with pytest.raises(
        SchemaMismatchError, match="xdts is missing; esz is string, not int"
    ):
        TableFolder(spark, str(tmp_path)).read("agency_event")


def test_does_not_overwrite_externally_written_table(spark, tmp_path):
    folder = TableFolder(spark, write_tables(tmp_path, agency_event=[make_call()]))
    with pytest.raises(FileExistsError):
        folder.write("agency_event", folder.read("agency_event").where("false"))
    assert folder.read("agency_event").count() == 1


def test_work_dirs_are_under_checkpoint_dir(spark):
    assert storage.new_work_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            failing=lambda: 1 / 0,
            slow=lambda: results.append(spark.range(5).count()),
        )
    assert results == [5]
