"""Parsers for command-line argument values."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

from callboard.functions.noise import NoiseRule
from callboard.functions.schedule import Schedule
from callboard.settings import PollSettings


def key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, value = text.split("=", 1)
    return key, value


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a ``timedelta``."""
    return timedelta(minutes=float(text))


def wall_clock(text: str) -> datetime:
    """Parse an ISO 8601 timestamp without a time zone, such as ``2024-01-15T12:00``."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"expected the dispatch system's local time without a zone, got {text}"
        )
    return timestamp


def rules_file(path: str) -> tuple[NoiseRule, ...]:
    """Load noise rules from a JSON array of objects with ``rule_id``, ``pattern`` and an optional ``marker``."""
    return tuple(
        NoiseRule(**rule) for rule in json.loads(Path(path).read_text(encoding="utf-8"))
    )


def parse_query_arguments(
    query: Callable, raw_args: Iterable[tuple[str, str]], settings: PollSettings
) -> dict[str, object]:
    """Build the keyword arguments for a predefined query, parsing each value by its type annotation."""
    parsers_by_type = {
        "int": int,
        "float": float,
        "str | None": str,
        "datetime": wall_clock,
        "timedelta": minutes,
        "Schedule": lambda text: Schedule(
            *map(wall_clock, text.split("/")), settings.interval
        ),
        "Sequence[int]": lambda text: [int(part) for part in text.split(",")],
        "Sequence[timedelta]": lambda text: [minutes(part) for part in text.split(",")],
        "Sequence[NoiseRule]": rules_file,
    }
    parameters = inspect.signature(query).parameters
    parsers_by_name = {
        name: parsers_by_type[param.annotation]
        for name, param in parameters.items()
        if param.annotation in parsers_by_type
    }
    kwargs = {"settings": settings} if "settings" in parameters else {}
    for name, text in raw_args:
        if name not in parsers_by_name:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it takes {sorted(parsers_by_name)}"
            )
        kwargs[name] = parsers_by_name[name](text)
    return kwargs
