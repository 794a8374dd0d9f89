"""Text normalization helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select the given columns (default: all), converting empty strings to null as the dispatch database does.

    Apply filters first: a filter above this projection cannot be pushed down to the file scan.
    """
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"nullif(`{name}`, '') AS `{name}`"
                if dtypes[name] == "string"
                else f"`{name}`"
            )
            for name in columns or dtypes
        )
    )


def normalize_address_part(column: str) -> Column:
    """Trim and uppercase a street address component, returning null if blank."""
    return F.expr(f"nullif(upper(trim(`{column}`)), '')")


def normalize_email(column: str) -> Column:
    """Trim and lowercase an email address, returning null if blank."""
    return F.expr(f"nullif(lower(trim(`{column}`)), '')")


def mask_digits(column: str) -> Column:
    """Replace each run of ASCII digits with ``#``."""
    return F.regexp_replace(column, "[0-9]+", "#")
