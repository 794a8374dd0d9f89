"""Test the business rules of a single poll on small synthetic datasets."""

from datetime import timedelta

from callboard import PollSettings, TableFolder
from callboard.functions.text import empty_as_null
from callboard.plans import board as merging
from callboard.plans import collect as collecting
from callboard.sources.storage import materialize
from tests.support.rows import (
    NOON,
    RECENT_TIMESTAMP,
    make_arrival,
    make_call,
    line,
    make_location,
)
from tests.support.tables import (
    assert_rows_equal,
    assert_results_equal,
    sources,
    timestamp_str_at,
    make_table_df,
)

TEN_MINUTES_OLD = timestamp_str_at("11:50:00")


def apply_poll(spark, board=(), settings=PollSettings(), **rows_by_table):
    collected = collecting.collect(sources(spark, **rows_by_table), NOON, settings)
    return merging.build_next_board(
        make_table_df(spark, "call_board", *board), collected, settings
    )


def narratives(spark, lines, calls=(make_call(),)):
    tables = make_table_df(spark, "agency_event", *calls), make_table_df(
        spark, "evcom", *lines
    )
    return collecting.collect_comments(*tables, NOON).select("comments")


def test_narrative_is_per_event_and_unit_count_is_per_call(spark):
    medical_call = {"num_1": "C2", "ag_id": "MED"}
    board = apply_poll(
        spark,
        agency_event=[make_call(), make_call(**medical_call)],
        common_event=[make_location()],
        evcom=[line("smoke"), line("*** alarm"), line("two hurt", lin_ord=2)],
        un_hi=[
            make_arrival("U1"),
            make_arrival("U1", **medical_call),
            make_arrival("U2", **medical_call),
        ],
    )
    result_df = board.select("num_1", "efeanme", "comments", "unit_count")
    assert_rows_equal(
        result_df,
        ("C1", "ELM", "smoke two hurt", 1),
        ("C2", "ELM", "smoke two hurt", 2),
    )


def test_inserts_only_open_calls_with_location_within_call_lookback(spark):
    calls = [
        make_call(xdts=""),
        make_call(num_1="closed", xdts=" "),
        make_call(num_1="old", ad_ts=TEN_MINUTES_OLD),
        make_call(eid=2),
    ]
    board = apply_poll(
        spark,
        agency_event=calls,
        common_event=[make_location()],
        un_hi=[make_arrival("U1", num_1="old")],
    )
    assert_rows_equal(
        board.select("eid", "num_1", "xdts", "comments", "unit_count"),
        (1, "C1", None, None, None),
    )


def test_attributes_and_narrative_stop_updating_before_unit_count(spark):
    timestamps = [TEN_MINUTES_OLD, timestamp_str_at("11:35:00")]
    board = apply_poll(
        spark,
        board=[
            make_call(ad_ts=ts, comments="first", unit_count=7) for ts in timestamps
        ],
        agency_event=[
            make_call(ad_ts=ts, tycod="FIRE", xdts=RECENT_TIMESTAMP)
            for ts in timestamps
        ],
        common_event=[make_location()],
        evcom=[line("later")],
        un_hi=[make_arrival("U1")],
    )
    result_df = board.select("ad_ts", "tycod", "xdts", "comments", "unit_count")
    assert_rows_equal(
        result_df,
        (timestamps[0], "SMOKE", None, "first", 1),
        (timestamps[1], "SMOKE", None, "first", 7),
    )


def test_upsert_overwrites_attributes_with_nulls_but_keeps_values_without_updates(
    spark,
):
    board = apply_poll(
        spark,
        board=[
            make_call(
                udts=timestamp_str_at("11:59:00"),
                xstreet1="OAK",
                comments="first",
                unit_count=7,
            )
        ],
        agency_event=[make_call()],
        common_event=[make_location()],
        evcom=[line("*** alarm")],
        un_hi=[make_arrival("U1", unit_status="ER")],
    )
    assert_rows_equal(
        board.select("udts", "xstreet1", "comments", "unit_count"),
        (RECENT_TIMESTAMP, None, "first", 7),
    )


def test_agency_change_updates_unit_count_only_within_call_lookback(spark):
    timestamps = [RECENT_TIMESTAMP, TEN_MINUTES_OLD]
    board = apply_poll(
        spark,
        board=[make_call(ad_ts=ts, unit_count=7) for ts in timestamps],
        agency_event=[make_call(ad_ts=ts, ag_id="MED") for ts in timestamps],
        common_event=[make_location()],
        un_hi=[make_arrival("U1", ag_id="MED")],
    )
    assert_rows_equal(
        board.select("ad_ts", "ag_id", "unit_count"),
        (RECENT_TIMESTAMP, "MED", 1),
        (TEN_MINUTES_OLD, "FIRE", 7),
    )


def test_poll_settings_control_source_filters(spark):
    settings = PollSettings(
        call_lookback=timedelta(minutes=30), narrative_key=5, arrival_status="OS"
    )
    board = apply_poll(
        spark,
        settings=settings,
        agency_event=[
            make_call(ad_ts=TEN_MINUTES_OLD),
            make_call(ad_ts=timestamp_str_at("11:32:00")),
        ],
        common_event=[make_location()],
        evcom=[line("ignored"), line("kept", comm_key=5)],
        un_hi=[
            make_arrival("U1"),
            make_arrival("U2"),
            make_arrival("U3", unit_status="OS"),
        ],
    )
    assert_rows_equal(
        board.select("comments", "unit_count"), ("kept", 1), ("kept", None)
    )


def test_lines_are_ordered_by_number_with_nulls_last(spark):
    lines = [
        line("c", lin_ord=None),
        line("b", lin_ord=10),
        line("a", lin_ord=2),
        line("d", cdts=""),
    ]
    assert_rows_equal(narratives(spark, lines), ("a b c d",))


def test_narrative_is_truncated_by_code_points_after_concatenation(spark):
    assert_rows_equal(
        narratives(spark, [line("a" * 2500), line("🚒" * 2500)]),
        ("a" * 2500 + " " + "🚒" * 1499,),
    )


def test_duplicate_call_repeats_each_narrative_line(spark):
    assert_rows_equal(
        narratives(
            spark, [line("a"), line("b")], calls=[make_call(), make_call(tycod="FIRE")]
        ),
        ("a a b b",),
    )


def test_counts_distinct_units_that_ever_arrived(spark):
    records = [
        make_arrival("U1"),
        make_arrival("U1"),
        make_arrival("U2"),
        make_arrival("U2", unit_status="CL"),
        make_arrival(None),
    ]
    records += [
        make_arrival("U3", unit_status="ER"),
        make_arrival("U4", unit_status="ar"),
        make_arrival("", num_1="C2"),
    ]
    calls_df = make_table_df(
        spark,
        "agency_event",
        make_call(),
        make_call(),
        make_call(num_1="C2"),
        make_call(num_1="C3"),
    )
    counts_df = collecting.collect_unit_counts(
        calls_df, make_table_df(spark, "un_hi", *records), NOON
    )
    assert_rows_equal(counts_df.select("num_1", "unit_count"), ("C1", 2), ("C2", 0))


def test_accepts_latest_version_with_min_location_and_rejects_other_rows(spark):
    calls = [
        make_call(tycod="OLD"),
        make_call(tycod="NEW", udts=timestamp_str_at("11:56:00")),
        make_call(num_1=""),
        make_call(ad_ts="junk"),
    ]
    locations = [make_location(), make_location(), make_location(efeanme="OAK")]
    tables = make_table_df(spark, "agency_event", *calls), make_table_df(
        spark, "common_event", *locations
    )
    accepted_df, rejected_df = collecting.split_recent_calls(*tables, NOON)
    assert_rows_equal(accepted_df.select("tycod", "efeanme"), ("NEW", "ELM"))
    assert_rows_equal(
        rejected_df.select("tycod", "efeanme", "reason"),
        ("OLD", "ELM", "superseded"),
        ("SMOKE", "ELM", "null_key"),
        ("SMOKE", "ELM", "bad_time"),
        ("OLD", "OAK", "superseded"),
        ("SMOKE", "OAK", "null_key"),
        ("SMOKE", "OAK", "bad_time"),
        ("NEW", "OAK", "spare_location"),
    )


def test_keeps_call_exactly_at_retention_boundary(spark):
    timestamps = [
        timestamp_str_at("09:59:59", "XX"),
        timestamp_str_at("10:00:00"),
        None,
    ]
    retained_df = merging.drop_expired(
        make_table_df(spark, "call_board", *(make_call(ad_ts=ts) for ts in timestamps)),
        NOON,
    )
    assert_rows_equal(retained_df.select("ad_ts"), (timestamps[1],), (None,))


def test_poll_is_idempotent_for_same_poll_time(spark, hostile_dir):
    tables = TableFolder(spark, hostile_dir)
    collected = collecting.collect(tables.sources(), NOON)
    first_board_df = materialize(
        merging.build_next_board(empty_as_null(tables.read("call_board")), collected)
    )
    assert_results_equal(
        merging.build_next_board(first_board_df, collected), first_board_df
    )
