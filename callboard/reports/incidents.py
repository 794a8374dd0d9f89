"""Reports on related events: linked by a dispatcher, marked as duplicates, or sharing an address."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.times import interval, seconds_between
from callboard.operators.graph import connected_components, resolve_roots
from callboard.operators.joins import join_on, semi_join
from callboard.operators.ordered import OrderedGroupScanner, max_before, sum_before
from callboard.operators.rows import (
    asc_nulls_last,
    top_n_per_key,
    union_by_name,
    drop_null_rows,
)
from callboard.plans.calls import get_events_with_address
from callboard.schemas import ADDRESS_COLUMNS
from callboard.sources.storage import materialize

# The comm_key and text prefixes of system lines in which a dispatcher references another call.
LINK_COMMENT_KEY = 1
LINKED_TO_PREFIX = "Linked to call "
DUPLICATE_OF_PREFIX = "Duplicate of call "


def _extract_referenced_call_numbers(
    agency_event: DataFrame, evcom: DataFrame, prefixes: Sequence[str]
) -> DataFrame:
    """Extract the distinct call numbers (``num_1``) referenced in each known event's comment lines."""
    comm = F.col("comm")
    suffixes = (
        F.when(comm.startswith(prefix), F.substr(comm, F.lit(len(prefix) + 1)))
        for prefix in prefixes
    )
    references = evcom.where(F.col("comm_key") == LINK_COMMENT_KEY).select(
        "eid", F.coalesce(*suffixes).alias("num_1")
    )
    return materialize(
        semi_join(references.where("num_1 != ''").distinct(), agency_event, ["eid"])
    )


def _get_events_by_call_number(
    agency_event: DataFrame, references: DataFrame
) -> DataFrame:
    """Return events that have a call with one of the referenced call numbers."""
    return semi_join(
        drop_null_rows(agency_event.select("eid", "num_1"), ["eid"]),
        references,
        ["num_1"],
    ).distinct()


def linked_incidents(agency_event: DataFrame, evcom: DataFrame) -> DataFrame:
    """Assign each event to an incident: its connected component of linked events, identified by the lowest ``eid``."""
    references = _extract_referenced_call_numbers(
        agency_event, evcom, [LINKED_TO_PREFIX, DUPLICATE_OF_PREFIX]
    )
    owners = _get_events_by_call_number(agency_event, references)
    # Link every event that references or owns a call number to its lowest owning eid to avoid pairwise edges.
    min_owners = owners.groupBy("num_1").agg(F.min("eid").alias("b"))
    edges = join_on(
        union_by_name([references, owners]), min_owners, ["num_1"]
    ).selectExpr("eid AS a", "b")
    components = connected_components(edges).toDF("eid", "incident_id")

    events = drop_null_rows(agency_event.select("eid"), ["eid"]).distinct()
    labelled_events = events.join(components, "eid", "left").withColumn(
        "incident_id", F.coalesce("incident_id", "eid")
    )
    events_with_counts = join_on(
        labelled_events,
        components.groupBy("incident_id").count(),
        ["incident_id"],
        "left",
    )
    return events_with_counts.selectExpr(
        "eid", "incident_id", "1 + zeroifnull(count) AS event_count"
    )


def duplicate_event_roots(agency_event: DataFrame, evcom: DataFrame) -> DataFrame:
    """Return each duplicate event with its parent and, unless the chain has a cycle, its root event."""
    references = _extract_referenced_call_numbers(
        agency_event, evcom, [DUPLICATE_OF_PREFIX]
    )
    # The parent is the lowest referenced eid other than the duplicate itself, so the two lowest per call number suffice.
    candidates = top_n_per_key(
        _get_events_by_call_number(agency_event, references),
        ["num_1"],
        asc_nulls_last(["eid"]),
        count=2,
    )
    parents = (
        join_on(references, candidates.withColumnRenamed("eid", "parent"), ["num_1"])
        .where("parent != eid")
        .groupBy(F.col("eid").alias("node"))
        .agg(F.min("parent").alias("parent"))
    )
    return resolve_roots(parents).selectExpr(
        "node AS eid", "parent AS parent_eid", "root AS root_eid", "int(hops) AS hops"
    )


def repeat_address_events(
    agency_event: DataFrame, common_event: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return events at a numbered street address that had other events within the preceding ``lookback``.

    Each event also emits a marker row at the start of its lookback window. Its prior event count is the
    difference in running count between the marker and the event, so cost per address is linear in its events.
    """
    timeline = (
        materialize(get_events_with_address(agency_event, common_event))
        .withColumn("is_event", F.explode(F.lit([False, True])))
        .withColumn(
            "at",
            F.col("created_at") - interval(lookback) * (~F.col("is_event")).cast("int"),
        )
    )
    scanner = OrderedGroupScanner.split(
        timeline, ADDRESS_COLUMNS, ["at", "is_event", "eid"]
    ).with_running(
        events_before=sum_before(F.expr("int(is_event)")),
        previous=max_before(F.expr("if(is_event, struct(created_at, eid), NULL)")),
    )
    events = scanner.rows.groupBy("eid", "created_at").agg(
        F.expr("max(events_before) - min(events_before) AS prior_events"),
        F.expr("max(previous) AS previous"),
    )
    return events.where("prior_events > 0").select(
        "eid",
        "created_at",
        "prior_events",
        F.col("previous.eid").alias("previous_eid"),
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
    )
