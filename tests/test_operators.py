"""Test the generic operators against brute-force results on random data with nulls, ties and a skewed key."""

import random
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callboard.operators import graph, joins, narratives, ordered, rows, skew, timeline
from tests.support.sessions import configured, get_physical_plan
from tests.support.tables import assert_rows_equal

NARRATIVE_FORMAT = narratives.NarrativeFormat(
    text="text", order=("place",), separator=", ", limit=25
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge the small shuffle partitions into a single block."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def frame(spark, columns, values):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*values)))))
    ).repartition(3)


def brute_force_narrative(lines):
    sorted_lines = sorted(lines, key=lambda line: (line[0] is None, line[0], line[1]))
    return NARRATIVE_FORMAT.separator.join(text for _, text in sorted_lines)[
        : NARRATIVE_FORMAT.limit
    ]


def random_line(rng):
    return rng.choice([None, *range(30)]), rng.choice("abé🚒") * rng.choice(
        [1, 1, 2, 5, 23, 24, 25, 26]
    )


def test_semi_and_anti_joins_handle_null_and_duplicate_keys(spark):
    left_df = frame(spark, "k", [(1,), (1,), (2,), (None,)])
    right_df = frame(spark, "k", [(1,), (1,), (None,)])
    assert_rows_equal(joins.semi_join_large(left_df, right_df, ["k"]), (1,), (1,))
    assert_rows_equal(joins.anti_join(left_df, right_df, ["k"]), (2,), (None,))


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        joins.join_on(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_below_size_limit(spark, width, is_broadcast):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            joins.BROADCAST_LIMIT_KEY: "5000",
        },
    ):
        plan = get_physical_plan(
            joins.join_on(spark.range(100), joins.broadcast_if_small(lookup_df), ["id"])
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_flags_one_top_row_per_key_and_counts_duplicates(spark):
    flagged_df = rows.flag_top_row_per_key(
        frame(spark, "k v", [(1, 2), (1, 2), (1, 3), (1, None)]),
        ["k"],
        rows.asc_nulls_last(["v"]),
    )
    assert_rows_equal(
        flagged_df, (1, 2, 2, True), (1, 3, 1, False), (1, None, 1, False)
    )


@pytest.mark.parametrize("counted_first", [False, True])
def test_truncate_lines_preserves_narrative_and_totals(spark, counted_first):
    rng = random.Random(1)
    lines = [
        (rng.choice([0, 0, None, rng.randrange(300)]), *random_line(rng), 1)
        for _ in range(3000)
    ]
    lines_df = frame(spark, "k place text n", lines)
    truncated_df = narratives.truncate_lines(
        lines_df,
        ["k"],
        NARRATIVE_FORMAT,
        totals=["n"],
        sized_by=lines_df if counted_first else None,
    )
    lines_by_key = defaultdict(list)
    for key, position, text, _ in lines:
        lines_by_key[key].append((position, text))
    assert_rows_equal(
        truncated_df.groupBy("k").agg(
            narratives.narrative(
                narratives.collect_ordered_lines(NARRATIVE_FORMAT), NARRATIVE_FORMAT
            ),
            F.sum("n"),
        ),
        *(
            (key, brute_force_narrative(group), len(group))
            for key, group in lines_by_key.items()
        ),
    )


def test_as_of_narrative_includes_each_visible_line_once(spark):
    rng = random.Random(2)
    lines = [
        (rng.randrange(12), rng.randrange(-5, 140), *random_line(rng), 1)
        for _ in range(900)
    ]
    as_of_points = [
        (key, rng.randrange(130))
        for key in range(14)
        for _ in range(key * key // 2 + 1)
    ]
    truncated_df = narratives.truncate_lines_as_of(
        frame(spark, "k tick place text n", lines),
        frame(spark, "k tick", as_of_points),
        ["k"],
        "tick",
        NARRATIVE_FORMAT,
        ["n"],
    )
    visible_lines = {
        (k, tick): [line[2:4] for line in lines if line[0] == k and line[1] <= tick]
        for k, tick in as_of_points
    }
    assert_rows_equal(
        truncated_df.groupBy("k", "tick").agg(
            narratives.narrative(
                narratives.collect_ordered_lines(NARRATIVE_FORMAT), NARRATIVE_FORMAT
            ),
            F.sum("n"),
        ),
        *(
            (*point, brute_force_narrative(group), len(group))
            for point, group in visible_lines.items()
            if group
        ),
    )


@pytest.mark.parametrize("repeats", [1, 2, 20])
def test_edge_case_lines_give_same_result_for_few_or_many_as_of_points(spark, repeats):
    duplicate = (1, 5, 2, "b", 1)
    null_tick = (1, None, None, "c", 1)
    late = (1, 10, 1, "d", 1)
    null_key = (None, 1, 1, "e", 1)
    lines_df = frame(
        spark,
        "k tick place text n",
        [duplicate, duplicate, null_tick, late, null_key, (2, 3, 1, "f", 1)],
    )
    as_of_df = frame(
        spark,
        "k tick",
        [*[(1, 4), (1, 5), (None, 5)] * repeats, (2, 2), (2, 3), (3, 1)],
    )
    prior_lines_df = frame(spark, "k tick place text n", [(1, 5, 1, "a", 7)])
    truncated_df = narratives.truncate_lines_as_of(
        lines_df, as_of_df, ["k"], "tick", NARRATIVE_FORMAT, ["n"], prior_lines_df
    )
    assert_rows_equal(
        truncated_df.groupBy("k", "tick").agg(
            narratives.narrative(
                narratives.collect_ordered_lines(NARRATIVE_FORMAT), NARRATIVE_FORMAT
            ),
            F.sum("n"),
        ),
        (1, 4, "c", 1),
        (1, 5, "a, b, b, c", 10),
        (2, 3, "f", 1),
    )


@pytest.mark.parametrize(
    ("copies", "text"), [(1, "a, b"), (2, "a, a, b, b"), (10**10, "a, " * 8 + "a")]
)
def test_narrative_repeats_each_line_by_copy_count(spark, copies, text):
    assert_rows_equal(
        spark.range(1).select(
            narratives.narrative(F.lit(["a", "b"]), NARRATIVE_FORMAT, F.lit(copies))
        ),
        (text,),
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_span_blocks_of_large_groups(spark):
    rng = random.Random(3)
    keys = [
        rng.choice(["large", None, f"small {rng.randrange(50)}"])
        for _ in range(4 * skew.DEFAULT_LARGE_GROUP_ROWS)
    ]
    values = [
        (key, position, rng.choice([None, rng.randrange(10_000)]))
        for position, key in enumerate(keys)
    ]
    scanner = ordered.OrderedGroupScanner.split(
        frame(spark, "k place v", values), ["k"], ["place"]
    )
    assert (
        scanner.blocks.select("k").distinct().count()
        == 2
        < scanner.blocks.select("k", "_block").distinct().count()
    )

    expected = []
    for _, group in groupby(
        sorted(values, key=lambda row: (row[0] or "", row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [v for *_, v in group[:index] if v is not None]
            following = [v for *_, v in group[index + 1 :] if v is not None]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    v = F.col("v")
    result = scanner.with_running(
        a=ordered.sum_before(v), b=ordered.max_before(v), c=ordered.min_after(v)
    )
    assert_rows_equal(result.rows, *expected)


@pytest.mark.usefixtures("many_partitions")
def test_large_group_of_identical_rows_is_numbered_without_gaps(spark):
    row_count = 2 * skew.DEFAULT_LARGE_GROUP_ROWS
    duplicates_df = spark.range(row_count, numPartitions=8).selectExpr(
        "id div 1000000 AS k", "id div 1000000 AS place"
    )
    scanner = ordered.OrderedGroupScanner.split(duplicates_df, ["k"], ["place"])
    assert scanner.blocks.select("_block").distinct().count() > 1
    assert_rows_equal(
        scanner.with_running(n=ordered.sum_before(F.lit(1))).rows.select("n"),
        *((n,) for n in range(row_count)),
    )


@pytest.mark.usefixtures("many_partitions")
def test_max_in_range_includes_both_bounds(spark):
    rng = random.Random(4)

    def random_point():
        return rng.choice(
            [
                (0, rng.randrange(12)),
                (rng.choice([None, 1, 2, 3]), rng.randrange(-50, 3000)),
            ]
        )

    probes = [random_point() for _ in range(2500)]
    events = [(*random_point(), rng.randrange(10**6)) for _ in range(2500)]
    result_df = timeline.add_max_in_range(
        frame(spark, "k t", probes), frame(spark, "k t v", events), ["k"], "t", "v", 4
    )

    def brute_force_max(key, tick):
        return max(
            (
                v
                for k, t, v in events
                if key is not None and k == key and abs(t - tick) <= 4
            ),
            default=None,
        )

    assert_rows_equal(
        result_df, *((key, tick, brute_force_max(key, tick)) for key, tick in probes)
    )


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = random.Random(5).sample(range(100, 10_000), 700)
    cycle_edges = [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5), (6, 7), (7, 6)]
    chain_edges = list(zip(chain[1:], chain))
    assert_rows_equal(
        graph.resolve_roots(frame(spark, "node parent", chain_edges + cycle_edges)),
        *(
            (node, parent, chain[0], hops)
            for hops, (node, parent) in enumerate(chain_edges, start=1)
        ),
        *((node, parent, None, None) for node, parent in cycle_edges),
    )


def test_connected_components_are_labeled_by_min_node_id(spark):
    rng = random.Random(6)
    path = rng.sample(range(-100, 100), 200)
    star_edges = [(9999, leaf) for leaf in range(1000, 1050)]
    edges = [*zip(path, path[1:]), *star_edges, (500, 500), (600, 601), (601, 600)]
    assert_rows_equal(
        graph.connected_components(frame(spark, "a b", edges)),
        *((node, -100) for node in range(-99, 100)),
        *((node, 1000) for node in [*range(1001, 1050), 9999]),
        (601, 600),
    )
