"""Strict parsers for date and timestamp strings from the issue tracker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.functions.labels import DAY_LABEL_FORMAT

# Validate the format first: Spark's parsers trim whitespace, ignore case and accept partial values.
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_UP_TO_MINUTES_PATTERN = r"^(.{16})"
_ISO_DATE_PATTERN = r"^(\d{4}-\d\d-\d\d)(T|\z)"
_DAY_LABEL_PATTERN = r"^\d\d-[A-Z][a-z][a-z]-\d{4}\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset (``-0400``, ``-04:00`` or ``Z``).

    Returns null for any other input.
    """
    with_seconds = F.regexp_replace(text, _UP_TO_MINUTES_PATTERN, "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), parsed)


def parse_written_date(text: Column) -> Column:
    """Parse a date formatted like ``2023-08-21``, ``2023-08-21T...`` or ``21-Aug-2023``.

    Returns null for invalid dates and other formats.
    """
    return F.when(
        text.rlike(_DAY_LABEL_PATTERN), F.try_to_date(text, DAY_LABEL_FORMAT)
    ).otherwise(F.regexp_extract(text, _ISO_DATE_PATTERN, 1).try_cast("date"))
