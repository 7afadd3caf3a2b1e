"""Column expressions for timestamps, local dates and durations.

Time zones are always passed explicitly; the session time zone is ignored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.config import ONE_DAY, ONE_HOUR, DayRange

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# 5 January 1970, in days since the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def _wall_clock_seconds(instant: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(instant, zone))


def local_day(instant: Column | str, zone: str) -> Column:
    """Return the local date of ``instant`` in ``zone``."""
    epoch_days = F.floor(_wall_clock_seconds(instant, zone) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_hour(instant: Column | str, zone: str) -> Column:
    """Return the hour (0-23) in ``zone``. An hour repeated by DST has the same value both times."""
    epoch_hours = F.floor(_wall_clock_seconds(instant, zone) / SECONDS_PER_HOUR)
    return F.pmod(epoch_hours, F.lit(24)).cast("int")


def local_week(instant: Column | str, zone: str) -> Column:
    """Return the Monday of the week containing ``instant`` in ``zone``."""
    return F.trunc(local_day(instant, zone), "week")


def local_month(instant: Column | str, zone: str) -> Column:
    """Return the first day of the month containing ``instant`` in ``zone``."""
    return F.trunc(local_day(instant, zone), "month")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def floor_time(instant: Column | str, interval: timedelta) -> Column:
    """Round ``instant`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``instant`` as elapsed time, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def hour_since(instant: Column | str, origin: datetime) -> Column:
    """Return the start of the hourly window containing ``instant``, aligned to ``origin``.

    Using local midnight as the origin aligns to local hours, even in zones with a half-hour offset.
    """
    offset = timedelta(seconds=origin.timestamp() % SECONDS_PER_HOUR)
    return add_duration(floor_time(add_duration(instant, -offset), ONE_HOUR), offset)


def in_day_range(column: str, days: DayRange, zone: str) -> Column:
    """Check whether a timestamp is within ``days``, using literal bounds for predicate pushdown."""
    start, end = days.bounds(zone)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def is_later(instant: Column, other: Column) -> Column:
    """Check whether ``instant`` is strictly later than ``other``, ordering nulls first."""
    return F.coalesce(instant > other, instant.isNotNull())


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return elapsed_micros(start, end) / MICROS_PER_HOUR


def business_hours_micros(
    start: Column | str, end: Column | str, zone: str, hours: range
) -> Column:
    """Return the microseconds from ``start`` to ``end`` within local ``hours``, Monday-Friday."""
    day_micros = to_micros(ONE_DAY)
    workday_micros = len(hours) * MICROS_PER_HOUR

    def cumulative_business_micros(instant: Column | str) -> Column:
        time_of_day = F.pmod(
            F.unix_micros(F.from_utc_timestamp(instant, zone)), F.lit(day_micros)
        )
        days = F.unix_date(local_day(instant, zone)) - _FIRST_MONDAY_EPOCH_DAY
        since_opening = F.greatest(
            time_of_day - hours.start * MICROS_PER_HOUR, F.lit(0)
        )
        week_to_date = F.pmod(days, F.lit(7)) * workday_micros + F.least(
            since_opening, F.lit(workday_micros)
        )
        return F.floor(days / 7) * 5 * workday_micros + F.least(
            week_to_date, F.lit(5 * workday_micros)
        )

    return cumulative_business_micros(end) - cumulative_business_micros(start)


def mean_hours(duration_micros: Column) -> Column:
    """Aggregate non-null durations to their mean in hours, or null if there are none.

    Sums as an exact decimal to avoid overflow and keep the result independent of partitioning.
    """
    total = F.sum(duration_micros.cast("decimal(20,0)")).cast("double")
    return F.try_divide(total, F.count(duration_micros)) / MICROS_PER_HOUR
