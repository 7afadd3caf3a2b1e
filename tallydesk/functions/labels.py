"""Report labels for dates, hours and day parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates are formatted like 05-Sep-2023. Each business hour has its own label; the remaining hours
# are grouped into two buckets.
DAY_LABEL_FORMAT = "dd-MMM-yyyy"
BUSINESS_HOURS = range(7, 19)
EARLY_DAY_PART = "12am-6am"
LATE_DAY_PART = "7pm-11pm"

HOUR_LABELS = tuple(
    f"{hour}{suffix}" for suffix in ("am", "pm") for hour in (12, *range(1, 12))
)
DAY_PARTS = (
    EARLY_DAY_PART,
    *(HOUR_LABELS[hour] for hour in BUSINESS_HOURS),
    LATE_DAY_PART,
)


def day_label(day: Column | str) -> Column:
    """Format a date as a label such as ``05-Sep-2023``."""
    return F.date_format(day, DAY_LABEL_FORMAT)


def hour_label(hour: Column) -> Column:
    """Format an hour (0-23) as ``12am`` through ``11pm``."""
    return F.get(F.lit(list(HOUR_LABELS)), hour)


def day_part(hour: Column) -> Column:
    """Map an hour (0-23) to its ``DAY_PARTS`` bucket."""
    return (
        F.when(hour < BUSINESS_HOURS.start, EARLY_DAY_PART)
        .when(hour >= BUSINESS_HOURS.stop, LATE_DAY_PART)
        .otherwise(hour_label(hour))
    )
