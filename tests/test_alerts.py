"""Test alert triggers and the outbox. Street and email addresses are synthetic."""

from callboard.alerts.upkeep import audit_triggers, propose_location_triggers
from tests.support.rows import make_call, make_location
from tests.support.tables import assert_rows_equal, datetime_at, make_table_df


def make_triggers_df(spark, *conditions):
    rows = (
        {"trigger_id": trigger_id, "trigger_kind": kind, **values}
        for trigger_id, (kind, values) in enumerate(conditions)
    )
    return make_table_df(spark, "alert_trigger", *rows)


def make_subscriptions_df(spark, *subscriptions):
    return make_table_df(
        spark,
        "alert_subscription",
        *(
            {"trigger_id": trigger_id, "email": email}
            for trigger_id, email in subscriptions
        ),
    )


def test_audit_reports_first_issue_per_trigger(spark):
    smoke_trigger = ("call_type", {"tycod": "SMOKE"})
    findings_df = audit_triggers(
        make_triggers_df(
            spark,
            smoke_trigger,
            smoke_trigger,
            smoke_trigger,
            ("location", {"estnum": "12"}),
        ),
        make_subscriptions_df(
            spark,
            (0, "a@example.org"),
            (1, "a@example.org"),
            (2, ""),
            (9, "a@example.org"),
        ),
    )
    assert_rows_equal(
        findings_df,
        (1, "duplicate", 0, 1),
        (2, "no_recipient", 0, 0),
        (3, "never_matches", None, 0),
        (9, "unknown_trigger", None, 1),
    )


def test_proposes_triggers_for_unmonitored_addresses_with_calls_on_multiple_days(spark):
    events = [
        ("ELM", "08"),
        ("elm ", "09"),
        ("OAK", "08"),
        ("OAK", "09"),
        ("ASH", "08"),
        ("ASH", "08"),
    ]
    calls = (
        make_call(eid=eid, ad_ts=f"202401{day}090000")
        for eid, (_, day) in enumerate(events)
    )
    proposals_df = propose_location_triggers(
        make_table_df(spark, "agency_event", *calls),
        make_table_df(
            spark,
            "common_event",
            *(
                make_location(eid=eid, efeanme=street)
                for eid, (street, _) in enumerate(events)
            ),
        ),
        make_triggers_df(spark, ("location", make_location(efeanme="Oak"))),
        min_days=2,
    )
    assert_rows_equal(
        proposals_df.select("efeanme", "event_count", "active_days"), ("ELM", 2, 2)
    )
