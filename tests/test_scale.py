"""Test the optimizations that keep jobs fast on large tables: predicate pushdown and skew handling."""

import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from callboard import Sources
from callboard.catalog import QUERIES
from callboard.learning.major_calls import with_major_label
from callboard.operators.narratives import truncate_lines_as_of
from callboard.plans.board import build_next_board
from callboard.plans.calls import accepted_calls
from callboard.plans.collect import collect
from callboard.plans.records import build_call_records
from callboard.reports.comments import late_comment_loss, ordered_comment_lines
from callboard.reports.incidents import repeat_address_events
from callboard.reports.tuning import unit_lookback_tuning
from callboard.reports.units import (
    first_arrival_waits,
    peak_units_on_scene,
    unit_response_times,
)
from callboard.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from callboard.settings import DEFAULT_SETTINGS
from tests.support.rows import NOON, RECENT_TIMESTAMP
from tests.support.sessions import (
    NO_BROADCAST_CONF,
    configured,
    measure_max_task_shuffle_rows,
    get_physical_plan,
    measure_shuffle_write_rows,
)

HOT_ROWS = 12_000

# Large-cluster thresholds, scaled down to the size of the test tables.
CLUSTER_LIKE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}

HOT_KEY_JOBS = {
    "poll": lambda tables, board: build_next_board(board, collect(tables, NOON)),
    "records": lambda tables, board: build_call_records(tables),
    "numbered lines": lambda tables, board: ordered_comment_lines(tables.evcom),
    "units on scene": lambda tables, board: peak_units_on_scene(tables.un_hi),
}
TIMELINE_JOBS = {
    "late lines": lambda tables: late_comment_loss(tables.agency_event, tables.evcom),
    "unit lookbacks": lambda tables: unit_lookback_tuning(
        tables.agency_event, tables.un_hi, [25]
    ),
    "waits": lambda tables: first_arrival_waits(tables.agency_event, tables.un_hi),
    "units on scene": lambda tables: peak_units_on_scene(tables.un_hi),
    "one unit's times": lambda tables: unit_response_times(
        tables.un_hi.withColumn("unid", F.lit("U1"))
    ),
    "units by deadline": lambda tables: with_major_label(
        accepted_calls(tables.agency_event, "ag_id"), tables.un_hi
    ),
}


def generate_skewed_table(spark, name, **column_exprs):
    """Generate a synthetic table of distinct rows, a third of which belong to event 0."""
    column_exprs = {
        "eid": "if(id % 3 = 0, 0, id)",
        "visible_at": "TIMESTAMP_NTZ '2024-01-15 11:56:00'",
        "comm": "'smoke is showing at the rear of building number ' || id",
        **dict.fromkeys(("ad_ts", "udts", "cdts"), f"'{RECENT_TIMESTAMP}'"),
        **{"ag_id": "'FIRE'", "unit_status": "'AR'", "comm_key": "0", "xdts": "NULL"},
        **column_exprs,
    }
    columns = (
        f"CAST({column_exprs.get(f.name, 'id')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in TABLE_SCHEMAS[name]
    )
    return spark.range(3 * HOT_ROWS, numPartitions=12).selectExpr(*columns)


def measure_largest_task_rows(spark, build_df):
    with configured(spark, CLUSTER_LIKE_CONF):
        return measure_max_task_shuffle_rows(
            spark, lambda: build_df().write.format("noop").mode("overwrite").save()
        )


@pytest.mark.parametrize(
    ("query", "filters", "unread"),
    [
        ("collect_calls", ["GreaterThan(ad_ts,20240115115200)"], []),
        (
            "collect_comments",
            ["GreaterThan(ad_ts,20240115115200)", "EqualTo(comm_key,0)"],
            ["visible_at", "tycod"],
        ),
        (
            "collect_unit_counts",
            ["GreaterThan(ad_ts,20240115113500)", "EqualTo(unit_status,AR)"],
            ["cdts", "udts"],
        ),
        ("poll_windows", [], ["tycod", "xdts", "esz"]),
    ],
)
def test_filters_and_projections_are_pushed_down(
    spark, hostile_dir, query, filters, unread
):
    plan = get_physical_plan(QUERIES[query](spark, hostile_dir))
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{section}: (.*)", plan))
        for section in ("PushedFilters", "ReadSchema")
    )
    assert [predicate for predicate in filters if predicate not in pushed_filters] == []
    assert [
        column for column in unread if re.search(rf"\b{column}:", read_schema)
    ] == []
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", ["collect_calls", "collect_comments", "collect_unit_counts"]
)
def test_recent_keys_are_broadcast_even_if_source_table_exceeds_threshold(
    spark, hostile_dir, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert re.search(
            "BroadcastHashJoin .* LeftSemi",
            get_physical_plan(QUERIES[query](spark, hostile_dir)),
        )


@pytest.mark.parametrize("job", HOT_KEY_JOBS)
def test_skewed_event_is_split_across_tasks(spark, job):
    hot_call_overrides = {"un_hi": {"num_1": "if(id % 3 = 0, 0, id)"}}
    tables = Sources(
        *(
            generate_skewed_table(spark, name, **hot_call_overrides.get(name, {}))
            for name in SOURCE_COLUMNS
        )
    )
    assert (
        measure_largest_task_rows(
            spark,
            lambda: HOT_KEY_JOBS[job](
                tables, generate_skewed_table(spark, "call_board")
            ),
        )
        < HOT_ROWS / 2
    )


@pytest.mark.parametrize("job", TIMELINE_JOBS)
def test_skewed_timeline_with_distinct_timestamps_is_split_across_tasks(spark, job):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-15 00:00:00' + id * INTERVAL 1 SECOND"
    timestamp_str_exprs = dict.fromkeys(
        ("ad_ts", "cdts"), f"date_format({timestamp_expr}, 'yyyyMMddHHmmss')"
    )
    column_exprs = {
        **timestamp_str_exprs,
        "visible_at": timestamp_expr,
        "num_1": "if(id % 3 = 0, 0, id)",
    }
    tables = Sources(
        *(generate_skewed_table(spark, name, **column_exprs) for name in SOURCE_COLUMNS)
    )
    assert (
        measure_largest_task_rows(spark, lambda: TIMELINE_JOBS[job](tables))
        < HOT_ROWS / 2
    )


@pytest.mark.parametrize("moments", [2, 50])
def test_skewed_narrative_is_split_across_tasks_for_few_or_many_as_of_points(
    spark, moments
):
    lines_df = generate_skewed_table(spark, "evcom").withColumn(
        "tick", F.expr(f"bigint(lin_ord % {moments})")
    )
    as_of_df = spark.range(moments).selectExpr("0L AS eid", "id AS tick")
    narrative_format = replace(DEFAULT_SETTINGS.narrative, limit=400)
    assert (
        measure_largest_task_rows(
            spark,
            lambda: truncate_lines_as_of(
                lines_df, as_of_df, ["eid"], "tick", narrative_format
            ),
        )
        < HOT_ROWS / 2
    )


def test_noise_rules_run_after_semi_join_on_recent_events(spark, hostile_dir):
    above_join, _, below_join = get_physical_plan(
        QUERIES["collect_comments"](spark, hostile_dir)
    ).partition("LeftSemi")
    assert (
        "DOR RESPONSE" in above_join
        and "DOR RESPONSE" not in below_join
        and "evcom" in below_join
    )


def test_skewed_address_is_split_across_tasks(spark):
    address_exprs = dict.fromkeys(
        ("estnum", "edirpre", "efeanme", "efeatyp"), "if(id % 3 = 0, 0, id)"
    )
    tables = generate_skewed_table(
        spark, "agency_event", eid="id"
    ), generate_skewed_table(spark, "common_event", eid="id", **address_exprs)
    assert (
        measure_largest_task_rows(
            spark, lambda: repeat_address_events(*tables, timedelta(hours=2))
        )
        < HOT_ROWS / 2
    )


def test_shuffle_size_does_not_scale_with_number_of_unit_lookbacks(spark):
    calls_df, units_df = (
        generate_skewed_table(spark, name, eid="id")
        for name in ("agency_event", "un_hi")
    )

    def count_shuffled_rows(lookback_minutes):
        return measure_shuffle_write_rows(
            spark,
            lambda: unit_lookback_tuning(
                calls_df, units_df, lookback_minutes
            ).collect(),
        )

    assert count_shuffled_rows(range(5, 61, 5)) < 1.1 * count_shuffled_rows([25])
