"""Batch boundaries, crashes and restarts change no streaming result, and state does not pile up."""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callboard import TableFolder
from callboard.functions.times import time_literal
from callboard.settings import EXPORTED_AT, FEED_ENDS_AT
from callboard.streaming.running import CommentStream, UnitCountStream
from callboard.streaming.watchdogs import UnansweredCallStream
from tests.support.rows import make_arrival, make_call, feed, line
from tests.support.tables import (
    make_arrow_table,
    assert_rows_equal,
    datetime_at,
    timestamp_str_at,
    make_table_df,
)


@dataclass(frozen=True)
class StreamTestCase:
    """A job, the table that it streams, its result, its further arguments, and its state with the deadline column."""

    kind: type
    streamed: str
    result: str
    arguments: tuple = ()
    fixed_tables: tuple = ()
    state: tuple | None = None


# Batches end in the middle of the rows of these instants, which are polls and deadlines too.
BATCH_BOUNDARIES = {
    "change_feed": ("12:08:00", "13:02:00", "13:08:00", "13:25:00"),
    "evcom": ("10:02:00", "10:08:00", "11:42:00", "11:56:00"),
    "un_hi": ("10:02:00", "10:25:00", "11:42:00", "11:56:00"),
}


class FileStreamSource:
    """A streamed table that gets one file, and so one micro-batch, at a time."""

    def __init__(self, spark, root, name):
        self.folder = Path(root, "inbox", f"{name}.parquet")
        self.folder.mkdir(parents=True)
        self.stream = TableFolder(spark, str(self.folder.parent)).stream(
            name, files_per_batch=1
        )

    def deliver(self, *parts):
        for part in parts:
            number = len(list(self.folder.iterdir()))
            path = self.folder / f"{number}.parquet"
            pq.write_table(part, path)
            os.utime(path, (1e9 + number, 1e9 + number))

    def deliver_changes(self, *batches):
        self.deliver(*(make_arrow_table("change_feed", changes) for changes in batches))


def make_job_crashing_after(kind, method):
    """A job that dies as soon as one of its methods has done its work."""

    def die(self, *arguments):
        getattr(kind, method)(self, *arguments)
        raise RuntimeError("power cut")

    return type(kind.__name__, (kind,), {method: die})


def split_into_batches(rows, times):
    rows = rows.sort_by("visible_at")
    instants = rows["visible_at"].to_pylist()
    ends = [
        instants.index(datetime_at(time)) + instants.count(datetime_at(time)) // 2
        for time in times
    ]
    return [rows[start:end] for start, end in zip([0, *ends], [*ends, len(rows)])]


def test_a_deadline_passes_even_if_its_call_gets_no_further_row(spark, tmp_path):
    opened, on_the_deadline, after_it = feed(
        ("12:01:00", "agency_event", make_call(ad_ts=timestamp_str_at("12:01:00"))),
        ("12:26:00", "evcom", line("another event", eid=2)),
        ("12:26:01", "evcom", line("another event", eid=2)),
    )
    job = UnansweredCallStream(spark, str(tmp_path), EXPORTED_AT)
    inbox = FileStreamSource(spark, tmp_path, "change_feed")
    inbox.deliver_changes([opened, on_the_deadline])
    job.drain(inbox.stream)
    assert_rows_equal(job.unanswered_calls())
    inbox.deliver_changes([after_it])
    job.drain(inbox.stream)
    assert_rows_equal(
        job.unanswered_calls().select("num_1", "deadline_at"),
        ("C1", datetime_at("12:26:00")),
    )


def test_an_arrival_long_before_its_call_answers_it(spark, tmp_path):
    changes = feed(
        ("12:01:00", "un_hi", make_arrival("U1")),
        ("14:00:00", "agency_event", make_call(ad_ts=timestamp_str_at("14:00:00"))),
    )
    job = UnansweredCallStream(spark, str(tmp_path), EXPORTED_AT)
    inbox = FileStreamSource(spark, tmp_path, "change_feed")
    inbox.deliver_changes(changes[:1], changes[1:])
    job.drain(inbox.stream)
    job.advance(inbox.stream, FEED_ENDS_AT)
    assert_rows_equal(job.unanswered_calls())


def test_a_record_that_is_no_arrival_still_ends_old_state(spark, tmp_path):
    job = UnitCountStream(
        spark, str(tmp_path), make_table_df(spark, "agency_event", make_call())
    )
    inbox = FileStreamSource(spark, tmp_path, "un_hi")
    inbox.deliver(
        make_arrow_table(
            "un_hi",
            [
                make_arrival("U1"),
                make_arrival(
                    "U1", unit_status="CL", visible_at=datetime_at("14:00:00")
                ),
            ],
        )
    )
    job.drain(inbox.stream)
    assert job.state("arrived_units").isEmpty() and job.unit_counts().count() == 1


def test_a_running_job_sees_calls_that_were_stored_after_its_start(spark, tmp_path):
    calls = FileStreamSource(spark, tmp_path, "agency_event")
    lines = FileStreamSource(spark, tmp_path, "evcom")
    job = CommentStream(
        spark,
        str(tmp_path),
        partial(TableFolder(spark, f"{tmp_path}/inbox").read, "agency_event"),
    )
    for eid in (1, 2):
        calls.deliver(make_arrow_table("agency_event", [make_call(eid=eid)]))
        lines.deliver(make_arrow_table("evcom", [line("smoke", eid=eid)]))
        job.drain(lines.stream)
    assert_rows_equal(
        job.narratives().select("eid", "comments"), (1, "smoke"), (2, "smoke")
    )
