"""Reports on unit arrival counts and response times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.stamps import with_parsed_timestamps
from callboard.functions.text import empty_as_null
from callboard.functions.times import SECOND, interval, seconds_between
from callboard.operators.joins import join_on
from callboard.operators.ordered import OrderedGroupScanner, min_after, sum_before
from callboard.operators.rows import union_by_name, drop_null_rows
from callboard.operators.timeline import add_as_of_aggregates
from callboard.plans.calls import accepted_calls
from callboard.plans.logs import get_arrival_records
from callboard.schemas import DISPATCH_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings
from callboard.sources.storage import materialize

DISPATCHED = "DP"
TRANSPORTING = "TR"
CLEARED = "CL"

_RUN_KEY = (*DISPATCH_KEY, "unid")
# HyperLogLog sketches of 2^14 registers have a standard error below 1%.
_SKETCH_LG_CONFIG_K = 14


def _get_status_times(un_hi: DataFrame) -> DataFrame:
    """Return status records that have a unit ID, a complete dispatch key and a parseable timestamp (``at``)."""
    records = with_parsed_timestamps(empty_as_null(un_hi), at="cdts")
    return drop_null_rows(records, [*_RUN_KEY, "at"]).select(
        *_RUN_KEY, "unit_status", "at"
    )


def _with_first_status_time(
    runs: DataFrame,
    un_hi: DataFrame,
    statuses: Sequence[str],
    condition: str,
    output_col: str,
) -> DataFrame:
    """Add each run's earliest timestamp among records that have one of ``statuses`` and satisfy ``condition``.

    Unlike a window function, the join and the partial aggregation can both spread a skewed unit across tasks.
    """
    records = _get_status_times(un_hi.where(F.col("unit_status").isin(*statuses)))
    first_times = (
        join_on(records, runs, _RUN_KEY)
        .where(condition)
        .groupBy(*_RUN_KEY)
        .agg(F.min("at").alias(output_col))
    )
    return runs.join(first_times, list(_RUN_KEY), "left")


def unit_response_times(
    un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per unit and call, with its dispatch time and the subsequent arrival and clear times."""
    dispatched_at = F.min(
        F.when(F.col("unit_status") == DISPATCHED, F.col("at"))
    ).alias("dispatched_at")
    runs = materialize(_get_status_times(un_hi).groupBy(*_RUN_KEY).agg(dispatched_at))
    runs = _with_first_status_time(
        runs,
        un_hi,
        [settings.arrival_status],
        "at >= coalesce(dispatched_at, at)",
        "arrived_at",
    )
    return (
        _with_first_status_time(
            materialize(runs), un_hi, [CLEARED], "at >= arrived_at", "cleared_at"
        )
        .withColumn("response_seconds", seconds_between("dispatched_at", "arrived_at"))
        .withColumn("busy_seconds", seconds_between("arrived_at", "cleared_at"))
    )


def peak_units_on_scene(
    un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each call's total arrived units, peak concurrent units on scene, and when the peak was first reached.

    A unit is on scene from its first arrival until it next transports or clears. Within the same second,
    departures are counted before arrivals.
    """
    arrivals = _get_status_times(
        un_hi.where(F.col("unit_status") == settings.arrival_status)
    )
    first_arrivals = materialize(
        arrivals.groupBy(*_RUN_KEY).agg(F.min("at").alias("came"))
    )
    scene_intervals = _with_first_status_time(
        first_arrivals, un_hi, [TRANSPORTING, CLEARED], "at > came", "went"
    )
    deltas = scene_intervals.selectExpr(
        *DISPATCH_KEY, "stack(2, came, 1, went, -1) AS (at, change)"
    ).where("at IS NOT NULL")
    deltas_per_second = deltas.groupBy(*DISPATCH_KEY, "at").agg(
        F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS arrivals")
    )
    scanner = OrderedGroupScanner.split(
        deltas_per_second, DISPATCH_KEY, ["at"], sized_by=first_arrivals
    )
    return (
        scanner.with_running(already_there=sum_before(F.col("change")))
        .rows.withColumn("on_scene", F.expr("already_there + change"))
        .groupBy(*DISPATCH_KEY)
        .agg(
            F.expr("sum(arrivals) AS arrived_units"),
            F.expr("max(on_scene) AS peak_units"),
            F.expr("min_by(at, struct(-on_scene, at)) AS peak_at"),
        )
    )


def approx_arrived_units(
    un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct arrived units per agency and day; a null agency or day marks a total row.

    HyperLogLog sketches are built once per agency and day, then unioned to compute the totals.
    """
    daily_sketches = (
        drop_null_rows(get_arrival_records(un_hi, settings), ["ag_id", "unid"])
        .groupBy("ag_id", F.col("visible_at").cast("date").alias("log_day"))
        .agg(
            F.count("*").alias("arrival_rows"),
            F.hll_sketch_agg(F.xxhash64("ag_id", "unid"), _SKETCH_LG_CONFIG_K).alias(
                "units"
            ),
        )
    )
    return daily_sketches.cube("ag_id", "log_day").agg(
        F.sum("arrival_rows").alias("arrival_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("units")).alias("unit_estimate"),
    )


def first_arrival_waits(
    agency_event: DataFrame, un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return calls with an arrival at or after creation, with the seconds until the first one as ``wait``."""
    # Timestamps are whole seconds, so "at or after creation" is the same as "strictly after the previous second".
    calls = accepted_calls(agency_event, "ag_id", "tycod").withColumn(
        "at", F.col("created_at") - interval(SECOND)
    )
    arrivals = get_arrival_records(un_hi, settings)
    arrival_times = with_parsed_timestamps(arrivals, at="cdts")
    sizing_df = union_by_name([arrivals, agency_event])
    calls_with_arrival = add_as_of_aggregates(
        calls,
        arrival_times,
        DISPATCH_KEY,
        "at",
        sizing_df,
        arrived_at=min_after(F.col("at")),
    )
    waits = calls_with_arrival.withColumn(
        "wait", seconds_between("created_at", "arrived_at")
    )
    return drop_null_rows(waits.drop("at", "arrived_at"), ["wait"])


def approx_arrival_percentiles(
    agency_event: DataFrame, un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of the time to first unit arrival per call type, with a rank error of at most 0.01%."""
    percentiles_by_type = (
        first_arrival_waits(agency_event, un_hi, settings)
        .groupBy("tycod")
        .agg(
            F.count("*").alias("call_count"),
            F.percentile_approx("wait", [0.5, 0.9, 0.99], 10_000).alias("p"),
        )
    )
    return percentiles_by_type.selectExpr(
        "tycod",
        "call_count",
        "p[0] AS p50_seconds",
        "p[1] AS p90_seconds",
        "p[2] AS p99_seconds",
    )
