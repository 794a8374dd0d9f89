"""Test as-of aggregates at multiple delays against brute-force counts."""

import pytest
from pyspark.sql import functions as F

from callboard.operators.ordered import sum_after, sum_before
from callboard.operators.skew import LARGE_GROUP_CONF_KEY
from callboard.operators.timeline import add_as_of_aggregates
from tests.support.sessions import configured
from tests.support.tables import assert_rows_equal

PROBES = [(1, 0), (1, 0), (1, 4), (2, 5), (3, 1), (None, 2)]
MARKS = [
    (1, -2),
    (1, 0),
    (1, 1),
    (1, 3),
    (1, 3),
    (1, 4),
    (1, 8),
    (1, None),
    (2, 3),
    (2, 8),
    (2, 9),
    (None, 2),
]


@pytest.mark.parametrize(
    ("most_rows", "delays"), [(1000, [-2, -1, 0, 3]), (5, [-2, -1, 0, 3]), (1000, [])]
)
def test_as_of_aggregates_use_separate_cutoff_per_delay(spark, most_rows, delays):
    def build_expected_row(key, tick, delay):
        visible_flags = [
            event_tick <= tick + delay
            for event_key, event_tick in MARKS
            if event_key == key and None not in (event_key, event_tick)
        ]
        return key, tick, delay, visible_flags.count(True), visible_flags.count(False)

    probes_df, events_df = (
        spark.createDataFrame(rows, "k long, tick long") for rows in (PROBES, MARKS)
    )
    aggregates = {"seen": sum_before(F.lit(1)), "late": sum_after(F.lit(1))}
    with configured(spark, {LARGE_GROUP_CONF_KEY: str(most_rows)}):
        result_df = add_as_of_aggregates(
            probes_df, events_df, ["k"], "tick", delays=delays, **aggregates
        )
    assert_rows_equal(
        result_df,
        *(build_expected_row(*probe, delay) for probe in PROBES for delay in delays)
    )
