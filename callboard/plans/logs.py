"""Filters and aggregations for the comment log (``evcom``) and the unit status log (``un_hi``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.noise import is_noise
from callboard.functions.text import empty_as_null
from callboard.operators.joins import semi_join_large
from callboard.operators.narratives import collect_ordered_lines, truncate_lines
from callboard.operators.ordered import sum_before
from callboard.operators.rows import drop_null_rows
from callboard.operators.timeline import add_as_of_aggregates
from callboard.schemas import DISPATCH_KEY
from callboard.settings import DEFAULT_SETTINGS, PollSettings


def narrative_lines(
    evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the non-empty, non-system comment rows, without applying the noise rules."""
    return empty_as_null(
        evcom.where(F.col("comm_key") == settings.narrative_key).where("comm != ''")
    )


def usable_lines(
    evcom: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the narrative lines that match no noise rule, including duplicates."""
    return narrative_lines(
        evcom.where(~is_noise("comm", settings.noise_rules)), settings
    )


def get_usable_lines_for_events(
    evcom: DataFrame,
    events: DataFrame,
    settings: PollSettings = DEFAULT_SETTINGS,
    exact: bool = True,
) -> DataFrame:
    """Return :func:`usable_lines` for the given events, applying noise rules only after :func:`semi_join_large`."""
    return drop_noise_lines(
        semi_join_large(narrative_lines(evcom, settings), events, ["eid"], exact),
        settings,
    )


def drop_noise_lines(
    lines: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop lines that match a noise rule, evaluating the rules after any upstream joins.

    Exploding a single-element array blocks predicate pushdown: Catalyst cannot move the filter below the generator.
    """
    flagged_df = lines.withColumn(
        "_is_noise", F.explode(F.array(is_noise("comm", settings.noise_rules)))
    )
    return flagged_df.where("NOT _is_noise").drop("_is_noise")


def collect_narrative_lines(
    lines: DataFrame,
    settings: PollSettings = DEFAULT_SETTINGS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collect the lines that start within each event's narrative length limit into an ordered ``lines`` array."""
    truncated_df = truncate_lines(
        drop_null_rows(lines, ["eid"]), ["eid"], settings.narrative, sized_by=sized_by
    )
    return truncated_df.groupBy("eid").agg(
        collect_ordered_lines(settings.narrative).alias("lines")
    )


def get_arrival_records(
    un_hi: DataFrame, settings: PollSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the status records that report an arrival, including duplicates."""
    return empty_as_null(un_hi.where(F.col("unit_status") == settings.arrival_status))


def count_units(arrivals: DataFrame) -> DataFrame:
    """Count the distinct unit IDs in each call's arrival records; 0 if all of them are null."""
    keyed_arrivals = drop_null_rows(arrivals, DISPATCH_KEY)
    return keyed_arrivals.groupBy(*DISPATCH_KEY).agg(
        F.count_distinct("unid").alias("unit_count")
    )


def get_first_arrivals(arrivals: DataFrame, time_col: str = "visible_at") -> DataFrame:
    """Return the earliest ``time_col`` per call and unit. A call's records with a null unit ID form one group."""
    return (
        drop_null_rows(arrivals, DISPATCH_KEY)
        .groupBy(*DISPATCH_KEY, "unid")
        .agg(F.min(time_col).alias(time_col))
    )


def with_unit_count_at_deadline(
    calls: DataFrame, first_arrivals: DataFrame
) -> DataFrame:
    """Add the ``unit_count`` from :func:`get_first_arrivals` rows visible as of each call's ``deadline_at``.

    The count is null if the call has no arrival record by its deadline.
    """
    probe_df = calls.withColumn("visible_at", F.col("deadline_at"))
    has_unit_id = F.isnotnull("unid").cast("int")
    counts_df = add_as_of_aggregates(
        probe_df,
        first_arrivals,
        DISPATCH_KEY,
        "visible_at",
        records=sum_before(F.lit(1)),
        units=sum_before(has_unit_id),
    )
    return counts_df.selectExpr(
        *calls.columns, "if(records > 0, units, NULL) AS unit_count"
    )
