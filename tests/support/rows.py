"""Source row factories with defaults, so tests override only the relevant fields. All values are synthetic."""

from __future__ import annotations

from tests.support.tables import datetime_at, timestamp_str_at

NOON = datetime_at("12:00:00")
RECENT_TIMESTAMP = timestamp_str_at("11:55:00")


def make_call(**values: object) -> dict:
    """Build a row for an open call created at 11:55. Also usable as a ``call_board`` row."""
    return {
        "eid": 1,
        "num_1": "C1",
        "ad_ts": RECENT_TIMESTAMP,
        "udts": RECENT_TIMESTAMP,
        "ag_id": "FIRE",
        "tycod": "SMOKE",
        **values,
    }


def make_location(**values: object) -> dict:
    """Build a location row for the default call's event."""
    return {"eid": 1, "estnum": "12", "efeanme": "ELM", "efeatyp": "ST", **values}


def line(comm: str | None, **values: object) -> dict:
    """Build a narrative line for the default call's event."""
    defaults = {
        "eid": 1,
        "cdts": RECENT_TIMESTAMP,
        "lin_grp": 1,
        "lin_ord": 1,
        "comm_key": 0,
        "visible_at": datetime_at("11:55:00"),
    }
    return {**defaults, "comm": comm, **values}


def make_arrival(unid: str | None, **values: object) -> dict:
    """Build a unit arrival row for the default call."""
    defaults = {
        "eid": 1,
        "num_1": "C1",
        "ag_id": "FIRE",
        "unit_status": "AR",
        "visible_at": datetime_at("11:57:00"),
    }
    return {**defaults, "unid": unid, **values}


def feed(*changes: tuple[str, str, dict]) -> list[dict]:
    """Build change feed rows from ``(time of day, table, row)`` tuples given in write order."""
    return [
        {
            **row,
            "change_id": change_id,
            "visible_at": datetime_at(time_of_day),
            "src_table": table,
        }
        for change_id, (time_of_day, table, row) in enumerate(changes, start=1)
    ]
