"""Helpers to override Spark configuration, run queries concurrently, and inspect plans and task metrics."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from callboard.operators.joins import BROADCAST_LIMIT_KEY

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_KEY: "-1",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def compute_concurrently(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``compute`` concurrently for each ``name`` parameter value in the module's selected tests.

    On small tables, single-threaded query planning dominates, so running queries concurrently saves most of the time.
    """
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.callspec.params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compute, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the maximum shuffle records read by any task, from the event log."""
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total records read from storage, from the event log."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def measure_shuffle_write_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the total shuffle records written, from the event log."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in _collect_task_metrics(spark, action)
    )


def measure_max_task_result_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the size of its largest task result (e.g. rows for a broadcast), from the event log."""
    return max(
        metrics["Result Size"] for metrics in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    offset = log_path.stat().st_size
    offset += len(_read_flushed_event_log(spark, log_path, offset))
    action()
    lines = _read_flushed_event_log(spark, log_path, offset).splitlines()
    task_end_events = (
        json.loads(line)
        for line in lines[:-1]
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
    )
    return [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]


def _read_flushed_event_log(spark: SparkSession, log_path: Path, offset: int) -> bytes:
    """Submit a marker job, wait for it to appear in the event log, and return the log from ``offset`` onward."""
    marker = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    for _ in range(600):
        with log_path.open("rb") as log_file:
            log_file.seek(offset)
            content = log_file.read()
        if marker.encode() in content:
            return content
        time.sleep(0.1)
    raise TimeoutError("the event log did not catch up")
