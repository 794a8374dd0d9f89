"""Runtime settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from callboard.functions.noise import NOISE_RULES, NoiseRule
from callboard.functions.schedule import Schedule
from callboard.operators.narratives import NarrativeFormat


@dataclass(frozen=True)
class PollSettings:
    """Lookback, filtering and retention settings for a poll.

    Attributes:
        interval: Time between consecutive polls.
        call_lookback: Maximum call age at which attributes, location and narrative are refreshed.
        unit_lookback: Maximum call age at which arrived units are recounted.
        retention: Age after which a call is evicted from the board, even if it is still open.
        noise_rules: Patterns for machine-generated lines to exclude from narratives.
        narrative_key: The ``comm_key`` of narrative lines; other keys mark system lines.
        arrival_status: The ``unit_status`` of a unit that has arrived.
        narrative: Sort order, separator and length limit of a narrative.
        zone: Time zone of the dispatch system's timestamps. Only needed to get the current time.
    """

    interval: timedelta = timedelta(minutes=2)
    call_lookback: timedelta = timedelta(minutes=8)
    unit_lookback: timedelta = timedelta(minutes=25)
    retention: timedelta = timedelta(hours=2)
    noise_rules: tuple[NoiseRule, ...] = NOISE_RULES
    narrative_key: int = 0
    arrival_status: str = "AR"
    narrative: NarrativeFormat = NarrativeFormat(
        text="comm", order=("cdts", "lin_grp", "lin_ord"), separator=" ", limit=4000
    )
    zone: ZoneInfo | None = None

    def __post_init__(self) -> None:
        for name in ("interval", "call_lookback", "unit_lookback", "retention"):
            duration = getattr(self, name)
            if duration <= timedelta(0) or duration.microseconds:
                raise ValueError(
                    f"{name} must be a positive number of whole seconds, got {duration}"
                )
        if self.retention < self.longest_lookback:
            raise ValueError(
                "retention must cover both lookbacks, or expired calls would be collected again"
            )

    @property
    def longest_lookback(self) -> timedelta:
        """Maximum call age at which a poll still reads data for the call."""
        return max(self.call_lookback, self.unit_lookback)

    def now(self) -> datetime:
        """Return the dispatch system's wall-clock time. Requires ``zone``, as a wrong guess could evict all current calls."""
        if self.zone is None:
            raise ValueError("name the dispatch system's time zone, or give the clock")
        return datetime.now(self.zone).replace(tzinfo=None)


DEFAULT_SETTINGS = PollSettings()

# Default reference times for the predefined queries: when the source tables were exported and when
# the recorded change feed ends. Jobs and plans always take their reference time as an argument.
EXPORTED_AT = datetime(2024, 1, 15, 12)
FEED_ENDS_AT = datetime(2024, 1, 15, 15)
POLLS_BEFORE_EXPORT = Schedule(
    datetime(2024, 1, 8), EXPORTED_AT, DEFAULT_SETTINGS.interval
)
POLLS_SINCE_EXPORT = Schedule(EXPORTED_AT, FEED_ENDS_AT, DEFAULT_SETTINGS.interval)
RECORDED_POLLS = Schedule(
    EXPORTED_AT + DEFAULT_SETTINGS.interval, FEED_ENDS_AT, DEFAULT_SETTINGS.interval
)
