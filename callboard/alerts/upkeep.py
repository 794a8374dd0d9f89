"""Maintenance reports that identify noisy, inactive, misconfigured and missing triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.alerts.triggers import met_conditions, trigger_conditions
from callboard.functions.text import normalize_email
from callboard.operators.joins import join_on, anti_join
from callboard.plans.calls import (
    accepted_calls,
    get_events_with_address,
    get_event_locations,
    with_normalized_address,
)
from callboard.plans.records import with_unit_counts
from callboard.schemas import ADDRESS_COLUMNS
from callboard.settings import DEFAULT_SETTINGS, PollSettings


def backtest_triggers(
    agency_event: DataFrame,
    common_event: DataFrame,
    un_hi: DataFrame,
    alert_trigger: DataFrame,
    settings: PollSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count each trigger's matches across all open and closed calls that have a location."""
    calls = with_unit_counts(
        accepted_calls(agency_event, "ag_id", "tycod", "sub_tycod"), un_hi, settings
    )
    calls_with_location = join_on(
        calls, get_event_locations(common_event, ADDRESS_COLUMNS), ["eid"]
    )
    conditions = trigger_conditions(alert_trigger)
    # The grouping sets count matches per day and per event; the other grouping column is null.
    match_counts = (
        met_conditions(
            calls_with_location.selectExpr("*", "date(created_at) AS day"),
            conditions,
            ["eid", "day"],
        )
        .groupingSets(
            [["condition", "day"], ["condition", "eid"]], "condition", "day", "eid"
        )
        .agg(F.count("*").alias("calls"))
    )
    condition_stats = match_counts.groupBy("condition").agg(
        F.expr("sum(calls) FILTER (WHERE day IS NOT NULL) AS matched_calls"),
        F.expr("count(eid) AS matched_events"),
        F.expr("count(day) AS active_days"),
        F.expr(
            "min_by(day, struct(-calls, day)) FILTER (WHERE day IS NOT NULL) AS busiest_day"
        ),
        F.expr("max(calls) FILTER (WHERE day IS NOT NULL) AS busiest_day_calls"),
    )
    return (
        join_on(conditions, condition_stats, ["condition"], "left")
        .drop("condition", "trigger_kind")
        .fillna(0)
    )


def audit_triggers(
    alert_trigger: DataFrame, alert_subscription: DataFrame
) -> DataFrame:
    """Return misconfigured triggers with their recipient count and a ``finding``.

    The finding is the first that applies: ``unknown_trigger`` if the ID appears only in subscriptions,
    ``never_matches`` if its condition is incomplete, ``no_recipient``, or ``duplicate`` if a
    trigger with a lower ID, given in ``same_as``, has the same condition.
    """
    conditions = trigger_conditions(alert_trigger)
    complete_conditions = conditions.where("condition.values IS NOT NULL")
    min_trigger_ids = complete_conditions.groupBy("condition").agg(
        F.min("trigger_id").alias("first")
    )
    recipient_counts = alert_subscription.groupBy("trigger_id").agg(
        F.count_distinct(normalize_email("email")).alias("count")
    )
    finding_sql = """CASE WHEN condition IS NULL THEN 'unknown_trigger'
                      WHEN first IS NULL THEN 'never_matches'
                      WHEN zeroifnull(count) = 0 THEN 'no_recipient'
                      WHEN first < trigger_id THEN 'duplicate' END AS finding"""
    return (
        join_on(conditions, min_trigger_ids, ["condition"], "left")
        .join(recipient_counts, "trigger_id", "full")
        .selectExpr(
            "trigger_id",
            finding_sql,
            "nullif(first, trigger_id) AS same_as",
            "zeroifnull(count) AS recipients",
        )
        .where("finding IS NOT NULL")
    )


def propose_location_triggers(
    agency_event: DataFrame,
    common_event: DataFrame,
    alert_trigger: DataFrame,
    min_days: int,
) -> DataFrame:
    """Return numbered street addresses with events on at least ``min_days`` days and no location trigger."""
    address = F.struct(*ADDRESS_COLUMNS).alias("address")
    address_stats = (
        get_events_with_address(agency_event, common_event)
        .groupBy(address)
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count(DISTINCT date(created_at)) AS active_days"),
            F.expr("max(created_at) AS last_event_at"),
        )
    )
    trigger_addresses = with_normalized_address(
        alert_trigger.where("trigger_kind = 'location'")
    ).select(address)
    proposals = anti_join(
        address_stats.where(F.col("active_days") >= min_days),
        trigger_addresses,
        ["address"],
    )
    return proposals.select("address.*", "event_count", "active_days", "last_event_at")
