"""SparkSession factory with the recommended configuration for callboard jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect only performance and cleanup, never results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # AQE chooses broadcast joins from runtime sizes and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints from completed steps would otherwise accumulate for the lifetime of a stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every AQE re-plan is explained for the event log; the verbose output takes longer than the re-plan itself.
    "spark.sql.ui.explainMode": "simple",
    # Recording a call site for every column expression costs more than planning a small poll.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A poll generates more classes than the default codegen cache holds, and the next poll reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "callboard",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
