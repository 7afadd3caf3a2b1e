"""Business rules and date ranges shared by all reports."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

# Support desk reporting rules: time zone, issue tracker project, resolved and waiting statuses,
# intake channels, queues excluded because they handle no phone calls, and close-rate thresholds.
TIMEZONE = "America/New_York"
PROJECT_ID = "10000"
RESOLVED_STATUS = "Resolved"
WAITING_STATUS = "Waiting for Customer"
WRITTEN_CHANNELS = ("Email", "Portal", "Live Chat")
PHONE_CHANNEL = "Phone"
KNOWN_CHANNELS = (*WRITTEN_CHANNELS, PHONE_CHANNEL)
STANDARD_QUEUE_TYPE = "STANDARD"
EXCLUDED_QUEUES = ("testqueue", "Offshore Support - Chat Only", "Onshore Support Chat")
GREEN_THRESHOLD = 90
AMBER_THRESHOLD = 75

ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class ReportRules:
    """Business rules that a job applies to all of its reports."""

    zone: str = TIMEZONE
    project: str = PROJECT_ID
    written_channels: tuple[str, ...] = WRITTEN_CHANNELS
    excluded_queues: tuple[str, ...] = EXCLUDED_QUEUES
    green_from: float = GREEN_THRESHOLD
    amber_from: float = AMBER_THRESHOLD


DEFAULT_RULES = ReportRules()


def start_of_day_utc(day: date, zone: str = TIMEZONE) -> datetime:
    """Return the start of ``day`` in ``zone`` as a UTC datetime."""
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(timezone.utc)


@dataclass(frozen=True)
class DayRange:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def through(cls, first: date, last: date) -> DayRange:
        """Create a range from ``first`` to ``last``, both inclusive."""
        return cls(first, last + ONE_DAY)

    @classmethod
    def day_before(cls, run_date: date) -> DayRange:
        """Create a single-day range for the reporting day, which is the day before ``run_date``."""
        return cls(run_date - ONE_DAY, run_date)

    @property
    def last(self) -> date:
        """The last date included in the range."""
        return self.end - ONE_DAY

    def as_of(self, day: date) -> DayRange:
        """Return the range truncated to exclude dates after ``day``."""
        return DayRange(self.start, min(self.end, day + ONE_DAY))

    def bounds(self, zone: str = TIMEZONE) -> tuple[datetime, datetime]:
        """Return the local-midnight bounds in UTC. A DST transition day has 23 or 25 hours."""
        return start_of_day_utc(self.start, zone), start_of_day_utc(self.end, zone)

    def __len__(self) -> int:
        return max((self.end - self.start).days, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))
