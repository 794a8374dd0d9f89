"""Registry of predefined queries, keyed by name.

Each query takes a SparkSession and a directory of exported tables and returns a DataFrame. All
other parameters have defaults.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from callboard.alerts import queries as alerts
from callboard.jobs import queries as jobs
from callboard.learning import queries as learning
from callboard.plans import queries as plans
from callboard.reports import queries as reports
from callboard.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, jobs, streaming, alerts, reports, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
