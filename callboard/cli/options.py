"""Command-line options shared by the subcommands."""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import date, datetime
from zoneinfo import ZoneInfo

from callboard.catalog import QUERIES
from callboard.cli.commands import STREAMS
from callboard.cli.values import key_value, minutes, rules_file, wall_clock
from callboard.settings import DEFAULT_SETTINGS, PollSettings


def _folder_option(flag: str, help_text: str) -> tuple[str, dict]:
    return flag, {"required": True, "metavar": "FOLDER", "help": help_text}


def _time_option(flag: str, help_text: str, required: bool = False) -> tuple[str, dict]:
    return flag, {
        "type": wall_clock,
        "required": required,
        "metavar": "TIME",
        "help": help_text,
    }


# Maps each command parameter name to its flag and ``add_argument`` keyword arguments.
OPTIONS = {
    "sources": _folder_option("--sources", "the input tables, each as <name>.parquet"),
    "board": _folder_option("--board", "the stored board"),
    "target": _folder_option("--target", "where the job keeps its tables"),
    "model": _folder_option("--model", "a stored model"),
    "day": (
        "--day",
        {
            "type": date.fromisoformat,
            "help": "the sources are an archive; rebuild only this day",
        },
    ),
    "clock": _time_option(
        "--clock",
        "the time of the poll; by default the latest poll time that has passed in --zone",
    ),
    "instant": (
        "--instant",
        {
            "type": datetime.fromisoformat,
            "help": "a time with offset, for the database's own",
        },
    ),
    "after": (
        "--after",
        {
            "type": wall_clock,
            "default": datetime.min,
            "help": "skip the changes up to this time",
        },
    ),
    "first": _time_option("--first", "the time of the first poll", required=True),
    "last": _time_option("--last", "the time of the last poll", required=True),
    "start": _time_option(
        "--start",
        "the last poll before the stream; needed by board, alert-service and unanswered-calls",
    ),
    "through": _time_option(
        "--through", "with --drain: a time up to which no row is left to come"
    ),
    "drain": (
        "--drain",
        {
            "action": "store_true",
            "help": "stop when the rows that have arrived are processed",
        },
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "metavar": "N", "help": "size of a micro-batch"},
    ),
    "by_day": (
        "--by-day",
        {
            "action": "store_true",
            "help": "the sources are an archive; read only the days needed",
        },
    ),
    "table": (
        "--table",
        {"default": "call_board", "help": "the board's table in the database"},
    ),
    "output": (
        "--output",
        {
            "metavar": "FOLDER",
            "help": "write Parquet to this new folder instead of a preview",
        },
    ),
    "parameter": (
        "--parameter",
        {"type": key_value, "action": "append", "default": [], "metavar": "NAME=VALUE"},
    ),
    "job": ("job", {"choices": list(STREAMS)}),
    "name": (
        "name",
        {
            "choices": list(QUERIES),
            "metavar": "NAME",
            "help": f"one of: {', '.join(QUERIES)}",
        },
    ),
}

_DURATION_SETTINGS = ("interval", "call_lookback", "unit_lookback", "retention")
_STRING_SETTINGS = ("noise_rules", "narrative_key", "arrival_status", "zone")


def add_setting_options(group: argparse._ArgumentGroup) -> None:
    """Add a command-line option for each poll setting."""
    for name in _DURATION_SETTINGS:
        default = getattr(DEFAULT_SETTINGS, name)
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag,
            type=minutes,
            default=default,
            metavar="MINUTES",
            help=f"default: {default}",
        )
    group.add_argument(
        "--zone",
        type=ZoneInfo,
        help="the dispatch system's time zone; needed without --clock",
    )
    group.add_argument(
        "--noise-rules",
        type=rules_file,
        default=DEFAULT_SETTINGS.noise_rules,
        metavar="JSON_FILE",
    )
    group.add_argument(
        "--narrative-key",
        type=int,
        default=DEFAULT_SETTINGS.narrative_key,
        metavar="COMM_KEY",
    )
    group.add_argument(
        "--arrival-status", default=DEFAULT_SETTINGS.arrival_status, metavar="CODE"
    )
    group.add_argument(
        "--separator",
        default=DEFAULT_SETTINGS.narrative.separator,
        help="what stands between two lines",
    )
    group.add_argument(
        "--narrative-limit",
        type=int,
        default=DEFAULT_SETTINGS.narrative.limit,
        metavar="CHARACTERS",
    )


def settings_from_args(args: argparse.Namespace) -> PollSettings:
    """Build ``PollSettings`` from the options added by :func:`add_setting_options`."""
    narrative = replace(
        DEFAULT_SETTINGS.narrative, separator=args.separator, limit=args.narrative_limit
    )
    return PollSettings(
        narrative=narrative,
        **{
            name: getattr(args, name)
            for name in (*_DURATION_SETTINGS, *_STRING_SETTINGS)
        },
    )
