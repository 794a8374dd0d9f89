"""Generate random dispatch tables with a high rate of edge cases.

All data is synthetic, including the email addresses and the intentionally malformed timestamps.
Values come from small pools to force key collisions, version ties and timestamps exactly on cutoffs.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from callboard.functions.stamps import to_stamp
from tests.support.tables import datetime_at

EXPORT_TIME = datetime_at("12:00:00")

INVALID_TIMESTAMPS = (
    "",
    " ",
    "junk",
    "2024",
    "20240230101500LT",
    "20240115116100",
    "20240115120560",
    "202401151203",
    "20240115240000",
    "00000101000000",
    "2024-01-15 11:55",
    "２０２４0115115900",
    "2024011512+100",
)
TEXTS = (
    "a",
    "b",
    "B",
    " ",
    "é",
    "🚗💥",
    "￿",
    "two\nlines",
    "x\nNOTE: inner",
    "NOTE\tTO CREW: ice",
    "NOTE\x0bTO: ice",
    "NOTE\xa0TO: ice",
    "bp 120/80",
    "open 24/7",
    "ABC/1",
    "*** alarm ---",
    "trailing ",
    "Field Event",
    "END OF DOR RESPONSE",
    "10-32 ** caution",
    "owner LICENSE: ok",
    "gate 17",
    "gate 2048",
    "** Event held for 15 minutes",
    "",
    None,
)
LONG_TEXTS = ("l" * 1999, "m" * 2000, "🚒" * 3998, "n" * 3999, "o" * 4000, "p" * 4001)
AGENCIES = ("A", "A", "A", "B", "B", "a", "A ", "", None)
TYPES = ("FIRE", "FIRE", "fire", "FALL", "", None)
SUBTYPES = ("HOME", "CAR", "", None)
NUMBERS = ("N1", "N1", "N1", "N2", "N1 ", "", None)
UNITS = ("U1", "U2", "U3", "U4", "u1", "U1 ", "", None)
STATUSES = ("AR", "AR", "AR", "AR", "DP", "ER", "TR", "CL", "ar", "", None)
CREATION_TIMES = (
    "09:59:59",
    "10:00:00",
    "10:30:00",
    "11:00:00",
    "11:35:00",
    "11:40:00",
    "11:52:00",
    "11:54:00",
    "11:57:00",
    "11:59:30",
    "12:00:00",
    "12:00:01",
    "12:04:00",
    "12:30:30",
    "12:54:00",
    "12:59:59",
    "13:00:00",
    "13:21:00",
    "14:35:00",
    "14:52:00",
    "14:58:00",
)
DELAYS = (
    -600,
    -1,
    0,
    0,
    0.5,
    30,
    60,
    120,
    120,
    121,
    240,
    300,
    360,
    479.999999,
    480,
    480.000001,
    600,
    900,
    1500,
    1501,
)


def generate_adversarial_tables(
    seed: int, num_events: int = 400
) -> dict[str, list[dict]]:
    """Generate rows for every declared table, keyed by table name."""
    builder = _AdversarialTableBuilder(random.Random(seed), num_events)
    for eid in range(num_events):
        builder.add_event(eid)
    builder.add_triggers()
    builder.add_regular_callers()
    return builder.finish()


class _AdversarialTableBuilder:
    def __init__(self, rng: random.Random, num_events: int) -> None:
        self.rng = rng
        self.pick = rng.choice
        self.events = num_events
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def add_event(self, eid: int | None) -> None:
        eid = self.pick([eid] * 16 + [None, 7, 7, -eid])
        event_start = datetime_at(self.pick(CREATION_TIMES)) - timedelta(
            days=self.pick([0] * 15 + [3])
        )
        for _ in range(self.pick((0, 1, 1, 2, 2, 3))):
            self._record(
                "common_event", self._after(event_start), eid=eid, **self._location()
            )
        for _ in range(self.rng.randrange(12)):
            self._add_line(eid, event_start)
        for _ in range(self.pick((0, 1, 1, 1, 2, 3))):
            self._add_call(eid, event_start)

    def add_triggers(self) -> None:
        for trigger_id in range(80):
            self.tables["alert_trigger"].append(
                {
                    "trigger_id": trigger_id,
                    "trigger_kind": self.pick(
                        ("location", "location", "call_type", "unit_count", "other")
                    ),
                    "min_units": self.pick((-1, 0, 1, 2, 2, 3, 9, None)),
                    **self._attributes(EXPORT_TIME),
                    **self._location(),
                }
            )
        emails = (
            "one@example.org",
            " ONE@example.org",
            "two@example.org",
            " ",
            "",
            None,
        )
        self.tables["alert_subscription"] = [
            {
                "subscriber_id": i % 9,
                "trigger_id": self.rng.randrange(90),
                "email": self.pick(emails),
            }
            for i in range(200)
        ]

    def add_regular_callers(self) -> None:
        for eid in range(self.events, self.events + 60):
            created_at = EXPORT_TIME - timedelta(
                days=self.rng.randint(1, 4), hours=self.pick((0, 2, 2, 4))
            )
            street = {"efeanme": self.pick(("ELM", "YEW", " yew")), "edirpre": None}
            self._store(
                "agency_event",
                {"eid": eid, "num_1": "N1", "ad_ts": self._stamp(created_at)},
            )
            self._store("common_event", {"eid": eid, **self._location(), **street})

    def finish(self) -> dict[str, list[dict]]:
        change_feed = self.tables["change_feed"]
        change_feed.sort(
            key=lambda change: change["visible_at"]
            - timedelta(seconds=self.pick((0, 0, 0, 400)))
        )
        for change_id, change in enumerate(change_feed):
            change["change_id"] = change_id
        change_feed.extend(self.rng.sample(change_feed, len(change_feed) // 10))
        self.tables["comment_review"] = [
            {
                "review_id": review_id,
                "comm": self.pick(TEXTS),
                "is_noise": self.pick((True, False, None)),
                "reviewed_at": datetime_at(self.pick(("12:30:00", "13:00:00"))),
            }
            for review_id in range(100)
        ]
        for rows in self.tables.values():
            self.rng.shuffle(rows)
        return dict(self.tables)

    def _add_call(self, eid: int | None, event_start: datetime) -> None:
        created_at = event_start + timedelta(
            seconds=self.pick((0, 0, 0, 0, 1, 60, 240, 1800))
        )
        call_number = self.pick((self.pick(NUMBERS), f"C{eid}"))
        call_key = {"eid": eid, "num_1": call_number, "ad_ts": self._stamp(created_at)}
        for _ in range(self.rng.randint(1, 6)):
            self._record(
                "agency_event",
                self._after(event_start),
                **call_key,
                **self._attributes(created_at),
            )
        for _ in range(self.rng.randrange(14)):
            unit = {
                "ag_id": self.pick(AGENCIES),
                "unid": self.pick(UNITS),
                "unit_status": self.pick(STATUSES),
            }
            reported_ts = self._stamp(self._after(created_at))
            self._record(
                "un_hi",
                self._after(created_at),
                eid=eid,
                num_1=call_number,
                cdts=reported_ts,
                **unit,
            )
        for _ in range(
            self.pick((0, 0, 1, 1, 2, 3))
            if event_start <= datetime_at("12:04:00")
            else 0
        ):
            board_fields = {
                "comments": self.pick(("old", "old ", "", None)),
                "unit_count": self.pick((0, 2, 99, None)),
            }
            self._store(
                "call_board",
                {
                    **call_key,
                    **self._attributes(created_at),
                    **self._location(),
                    **board_fields,
                },
            )

    def _add_line(self, eid: int | None, event_start: datetime) -> None:
        comm_key = self.pick((0, 0, 0, 0, 0, 0, 1, 2, None))
        comm = self.pick(LONG_TEXTS if self.rng.random() < 0.06 else TEXTS)
        if comm_key == 1:
            referenced_call = self.pick(
                [f"C{self.rng.randrange(self.events)}"] * 30 + [f"C{eid}", "N2", ""]
            )
            comm = (
                self.pick(
                    (
                        "Linked to call ",
                        "Duplicate of call ",
                        "Duplicate of call ",
                        "linked to call ",
                    )
                )
                + referenced_call
            )
        sort_keys = {
            "lin_grp": self.pick((1, 2, 10, None)),
            "lin_ord": self.pick((1, 2, None)),
        }
        written_ts = self._stamp(event_start + timedelta(seconds=self.pick((0, 0, 60))))
        self._record(
            "evcom",
            self._after(event_start),
            eid=eid,
            cdts=written_ts,
            comm_key=comm_key,
            comm=comm,
            **sort_keys,
        )

    def _record(self, table: str, visible_at: datetime, **row: object) -> None:
        if visible_at <= EXPORT_TIME:
            self._store(table, {**row, "visible_at": visible_at})
        else:
            src_table = self.pick([table] * 60 + [table.upper()])
            self.tables["change_feed"].append(
                {**row, "visible_at": visible_at, "src_table": src_table}
            )

    def _store(self, table: str, row: dict) -> None:
        self.tables[table].extend([row] * self.pick((1, 1, 1, 1, 1, 2, 3)))

    def _after(self, base_time: datetime) -> datetime:
        return base_time + timedelta(seconds=self.pick(DELAYS))

    def _stamp(self, timestamp: datetime) -> str | None:
        if self.rng.random() < 0.1:
            return self.pick((*INVALID_TIMESTAMPS, None))
        return to_stamp(timestamp) + self.pick(("", "", "", "LT", "LT", " ", "\t"))

    def _attributes(self, created_at: datetime) -> dict:
        closed_ts = self._stamp(
            created_at + timedelta(seconds=self.pick((-60, 0, 120, 7200, 7201, 9000)))
        )
        return {
            "ag_id": self.pick(AGENCIES),
            "tycod": self.pick(TYPES),
            "sub_tycod": self.pick(SUBTYPES),
            "udts": self._stamp(created_at + timedelta(seconds=self.pick((0, 60)))),
            "xdts": self.pick((None, None, None, "", closed_ts)),
            "esz": self.pick((2, 10, None)),
        }

    def _location(self) -> dict:
        return {
            "estnum": self.pick(("1", "1", " 1", "20", "", None)),
            "edirpre": self.pick(("N", " ", None, None)),
            "efeanme": self.pick(("PEÑA", "peña ", "ELM", "ELM", " ", None)),
            "efeatyp": self.pick(("ST", "st", "ST", None)),
            "xstreet1": self.pick(("OAK", " ", "", None)),
            "xstreet2": self.pick(("ASH", None)),
        }
