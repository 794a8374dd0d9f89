"""Test that a stream's per-batch cost stays constant over time without losing data."""

from datetime import timedelta
from functools import partial
from callboard.functions.stamps import to_stamp
from callboard.settings import EXPORTED_AT
from callboard.streaming.watchdogs import UnansweredCallStream
from tests.support.rows import make_arrival, make_call, feed, line, make_location
from tests.support.sessions import configured, measure_input_rows
from tests.support.tables import assert_rows_equal, make_table_df

EVENTS_PER_BATCH = 200
# Parquet page and row group sizing of a large table, scaled down to the test batches.
SMALL_PARQUET_PAGE_CONF = {
    "parquet.page.row.count.limit": "50",
    "parquet.page.size.row.check.min": "10",
}


def store_events(job, batch_id, now, eids, tables):
    """Have the job store one micro-batch with one row per event and table, and return that batch."""
    row_templates = dict(
        agency_event=make_call(ad_ts=to_stamp(now)),
        common_event=make_location(),
        evcom=line("a"),
        un_hi=make_arrival("U"),
    )
    changes = feed(
        *(
            ("12:00", name, {**row_templates[name], "eid": eid})
            for eid in eids
            for name in tables
        )
    )
    changes = (
        {**row, "visible_at": now, "change_id": 10_000 * batch_id + row["change_id"]}
        for row in changes
    )
    batch_df = make_table_df(job.spark, "change_feed", *changes).coalesce(1)
    job.store_batch(job.prepare(batch_df), batch_id)
    return batch_df


def measure_rows_read_over_batches(job, num_batches, calls_in):
    """Measure the input rows of each micro-batch that finalizes the calls of a batch in `calls_in`.

    A last batch adds two calls: one for the first event and one for an unknown event.
    Return the row counts and the time to which the job was advanced.
    """
    rows_read, now = [], EXPORTED_AT
    for batch_id in range(num_batches):
        eids = range(batch_id * EVENTS_PER_BATCH, (batch_id + 1) * EVENTS_PER_BATCH)
        tables = [
            "common_event",
            "evcom",
            "un_hi",
            *["agency_event"] * (batch_id in calls_in),
        ]
        now += timedelta(hours=1) if batch_id - 1 in calls_in else timedelta(seconds=1)
        run_batch = partial(store_events, job, batch_id, now, eids, tables)
        if batch_id - 1 in calls_in:
            rows_read.append(measure_input_rows(job.spark, run_batch))
        else:
            run_batch()
    batch_df = store_events(job, num_batches, now, [0, -1], ["agency_event"])
    job.advance(batch_df, now + timedelta(minutes=30))
    return rows_read, now + timedelta(minutes=30)


def test_unanswered_call_stream_input_rows_stay_bounded_after_thirty_batches(
    spark, tmp_path
):
    job = UnansweredCallStream(spark, str(tmp_path), EXPORTED_AT)
    with configured(
        spark, {**SMALL_PARQUET_PAGE_CONF, "spark.sql.shuffle.partitions": "1"}
    ):
        (early_rows_read, late_rows_read), _ = measure_rows_read_over_batches(
            job, 32, calls_in=(2, 30)
        )
    assert late_rows_read <= 1.1 * early_rows_read
    assert_rows_equal(job.unanswered_calls().select("eid"), (-1,))
    assert job.appended("arrivals").count() == 32 * EVENTS_PER_BATCH
    assert (
        len({path.rpartition("/")[0] for path in job.appended("arrivals").inputFiles()})
        == 4
    )
