"""Shared storage utilities: checkpoints, working directories and basic file operations.

Paths are resolved through the Hadoop FileSystem API, so they may point to HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_shared_root_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session that has no such folder falls back on a temporary one.
    """
    sc = spark.sparkContext
    with _shared_root_lock:
        root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="callboard-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path in shared storage."""
    return f"{get_shared_root(spark)}/callboard/{prefix}-{uuid.uuid4().hex}"


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique directory path in shared storage."""
    return output_dir or new_work_dir(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in shared storage, for iterative algorithms.

    A checkpoint from :func:`materialize` inherits its plan's size estimate. Each self-join squares that
    estimate until the arithmetic alone stalls query planning. A table is planned using its actual size.
    """
    path = new_work_dir(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per path would take seconds in a large directory.
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
