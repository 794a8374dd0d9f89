"""Run independent Spark actions concurrently so that small jobs are not blocked by large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, /, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run the actions in threads and return their results by name. All finish before this returns or raises."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Apply ``action`` to each name using :func:`run_concurrently`."""
    return run_concurrently(spark, **{name: partial(action, name) for name in names})
