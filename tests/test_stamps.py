"""Test timestamp strings, wall-clock arithmetic and schedules. The malformed timestamps are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from callboard import PollSettings
from callboard.functions import stamps, times
from tests.support.hostile import INVALID_TIMESTAMPS
from tests.support.sessions import get_physical_plan
from tests.support.tables import (
    assert_rows_equal,
    datetime_at,
    collect_dicts,
    timestamp_str_at,
    make_table_df,
)


def calls(spark, *values):
    return make_table_df(
        spark, "agency_event", *({"ad_ts": value} for value in values)
    ).select("ad_ts")


def parse_timestamp_in_python(text):
    digits = text[:14]
    if len(digits) < 14 or not (digits.isascii() and digits.isdigit()):
        return None
    try:
        return datetime(
            int(digits[:4]),
            *(int(digits[start : start + 2]) for start in range(4, 14, 2)),
        )
    except ValueError:
        return None


def test_timestamp_parsing_matches_python(spark):
    rng = random.Random(7)
    fields = [
        ("0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999"),
        ("00", "02", "04", "10", "12", "13"),
    ]
    fields += [
        ("00", "10", "28", "29", "30", "31", "32"),
        ("00", "02", "23", "24"),
        ("00", "59", "60"),
        ("59", "60"),
    ]
    timestamp_strs = {
        "".join(map(rng.choice, fields)) + rng.choice(("", "LT", "9", " "))
        for _ in range(3000)
    } | {*INVALID_TIMESTAMPS}
    assert_rows_equal(
        stamps.with_parsed_timestamps(calls(spark, *timestamp_strs), at="ad_ts"),
        *((text, parse_timestamp_in_python(text)) for text in timestamp_strs),
    )


def test_timestamp_in_session_time_zone_dst_gap_round_trips(spark):
    parsed_df = stamps.with_parsed_timestamps(
        calls(spark, "20240310023000LT"), at="ad_ts"
    )
    round_trip_df = parsed_df.select(
        times.seconds_to_timestamp(times.timestamp_to_seconds("at")),
        times.as_wall_clock(times.as_instant("at")),
        stamps.format_stamp(F.col("at")),
        times.seconds_between(times.time_literal(datetime(2024, 3, 10)), "at"),
    )
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_rows_equal(
        round_trip_df, (dst_gap_time, dst_gap_time, "20240310023000", 9000)
    )


def test_timestamp_is_parsed_once_for_multiple_predicates(spark, hostile_dir):
    parsed_df = stamps.with_parsed_timestamps(
        spark.read.parquet(f"{hostile_dir}/agency_event.parquet"), at="ad_ts"
    )
    assert (
        get_physical_plan(parsed_df.where("at IS NOT NULL AND year(at) = 2024")).count(
            "RLIKE"
        )
        == 1
    )


def test_lookback_compares_strings_and_has_no_upper_bound(spark):
    values = [
        timestamp_str_at("11:52:00"),
        timestamp_str_at("11:52:00", "XX"),
        timestamp_str_at("11:52:01"),
        timestamp_str_at("13:00:00"),
        "junk",
        "1999",
        None,
    ]
    in_lookback_df = calls(spark, *values).where(
        stamps.in_lookback("ad_ts", datetime_at("12:00:00"), timedelta(minutes=8))
    )
    assert_rows_equal(in_lookback_df, *((value,) for value in values[1:5]))


def test_latest_cutoff_is_last_second_that_sorts_before_timestamp_string(spark):
    values = [
        timestamp_str_at("11:52:00"),
        timestamp_str_at("11:52:00", "XX"),
        "2024",
        "20240115116100",
        "20240230101500",
        "2024-01-15",
    ]
    parsed_df = stamps.with_parsed_timestamps(calls(spark, *values), at="ad_ts")
    cutoff = F.coalesce(
        stamps.latest_cutoff_second("ad_ts", "at"),
        stamps.latest_cutoff_second_from_text("ad_ts"),
    )
    for row in collect_dicts(
        parsed_df.select("ad_ts", times.seconds_to_timestamp(cutoff).alias("cutoff"))
    ):
        assert (
            stamps.to_stamp(row["cutoff"])
            < row["ad_ts"]
            <= stamps.to_stamp(row["cutoff"] + times.SECOND)
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda: PollSettings(call_lookback=timedelta(minutes=-1)),
        lambda: PollSettings(retention=timedelta(minutes=10)),
        lambda: times.time_literal(datetime(2024, 1, 15, tzinfo=timezone.utc)),
    ],
)
def test_invalid_time_arguments_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
