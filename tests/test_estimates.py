"""Test that approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from callboard.reports import queries
from tests.support.rows import make_arrival, line
from tests.support.tables import run_reference_sql, collect_dicts, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic logs with more distinct units and line shapes than the sketches can count exactly."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    texts = [str(i).translate(digits_to_letters) for i in range(60_000)]
    texts += [
        f"{'x' * prefix_length} {i}"
        for prefix_length in range(1, 30)
        for i in range(10 * prefix_length)
    ]
    arrivals = [make_arrival(f"U{i}", ag_id=f"A{i % 2}") for i in range(60_000)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), evcom=map(line, texts), un_hi=arrivals
    )


@pytest.fixture(params=["sample", "hostile_dir", "crowded_dir", "empty_dir"])
def data_dir(request, sample_root):
    return (
        str(sample_root / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_units_are_within_three_percent(spark, data_dir):
    exact_rows = collect_dicts(
        run_reference_sql(data_dir, "arrived_units_by_agency_and_day")
    )
    exact_by_key = {(row["ag_id"], row["log_day"]): row for row in exact_rows}
    estimates = collect_dicts(queries.approx_arrived_units(spark, data_dir))
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        expected = exact_by_key[row["ag_id"], row["log_day"]]
        assert row["arrival_rows"] == expected["arrival_rows"]
        assert row["unit_estimate"] == pytest.approx(expected["units"], rel=0.03)


def test_approx_percentiles_are_observed_waits_within_rank_error(spark, data_dir):
    waits_by_type = defaultdict(list)
    for row in collect_dicts(run_reference_sql(data_dir, "first_arrival_waits")):
        waits_by_type[row["tycod"]].append(row["wait"])
    estimates = collect_dicts(queries.approx_arrival_percentiles(spark, data_dir))
    assert {row["tycod"]: row["call_count"] for row in estimates} == {
        call_type: len(waits) for call_type, waits in waits_by_type.items()
    }
    for row in estimates:
        count = row["call_count"]
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            ranks = [
                rank
                for rank, wait in enumerate(
                    sorted(waits_by_type[row["tycod"]]), start=1
                )
                if wait == estimate
            ]
            assert (
                min(abs(rank - count * percentile / 100) for rank in ranks)
                <= 1 + count / 1000
            )


def test_finds_all_frequent_shapes_and_excludes_rare_ones(spark, data_dir):
    exact_counts = {
        row["shape"]: row["line_count"]
        for row in collect_dicts(run_reference_sql(data_dir, "line_shapes"))
    }
    total = sum(exact_counts.values())
    estimates = {
        row["shape"]: row["line_estimate"]
        for row in collect_dicts(queries.frequent_line_shapes(spark, data_dir))
    }
    assert {
        shape for shape, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for shape, estimate in estimates.items():
        assert exact_counts[shape] >= 0.001 * total
        assert abs(estimate - exact_counts[shape]) <= 0.0005 * total
