"""Predict how long calls stay open, since the board misses closures after the lookback window.

Durations are long-tailed, so the model predicts a median using hierarchical shrinkage. The estimate
starts at the global median and is adjusted towards the median for the call's type, then its subtype,
then its subtype and agency, with each adjustment weighted by group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.joins import join_on
from callboard.operators.rows import drop_null_rows
from callboard.plans.calls import accepted_calls, with_open_seconds

# (group-by columns, smoothing count): the group size at which its median and the prior estimate have equal weight.
_GROUPINGS = (
    (("tycod",), 3),
    (("tycod", "sub_tycod"), 100),
    (("tycod", "sub_tycod", "ag_id"), 100),
)


def get_calls_with_durations(agency_event: DataFrame) -> DataFrame:
    """Return the accepted calls with their feature columns and, for closed calls, ``open_seconds``."""
    return with_open_seconds(
        accepted_calls(agency_event, "ag_id", "tycod", "sub_tycod", "xdts")
    ).drop("xdts")


def with_predicted_seconds(calls_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, estimated from ``open_seconds`` in ``train_df``, or 0 if it has no closed calls."""
    closed_df = drop_null_rows(train_df, ["open_seconds"])
    log_median = F.log1p(F.percentile_approx("open_seconds", 0.5))
    estimates_df = calls_df.withColumn(
        "estimate", F.lit(closed_df.agg(log_median).first()[0] or 0.0)
    )
    for group_cols, smoothing_count in _GROUPINGS:
        group_key = F.struct(*group_cols)
        medians_df = closed_df.groupBy(group_key.alias("group")).agg(
            log_median.alias("median"),
            (F.count("*") / (F.count("*") + smoothing_count)).alias("weight"),
        )
        estimates_df = join_on(
            estimates_df.withColumn("group", group_key), medians_df, ["group"], "left"
        ).selectExpr(
            *calls_df.columns,
            "estimate + zeroifnull(weight * (median - estimate)) AS estimate",
        )
    return estimates_df.select(
        *calls_df.columns, F.expm1("estimate").alias("predicted_seconds")
    )
