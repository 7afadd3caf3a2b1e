"""Column expressions for resolution status and for summing, rounding and rating metrics."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.config import AMBER_THRESHOLD, GREEN_THRESHOLD, RESOLVED_STATUS


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return functools.reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns)
    )


def is_resolved(status_col: str = "status_snapshot") -> Column:
    """Check for an exact match on the resolved status. Null-safe: null counts as unresolved."""
    return F.col(status_col).eqNullSafe(RESOLVED_STATUS)


def finite_or_zero(column: str) -> Column:
    """Replace null, NaN and infinite metric values with 0."""
    return F.when(F.abs(column) < float("inf"), F.col(column)).otherwise(0.0)


def truncated_sum(column: str) -> Column:
    """Sum the metric values in a group and truncate the total toward zero.

    Sums as an exact decimal, so floating-point error from group size or row order cannot cause a
    total of 3 to truncate to 2.
    """
    return F.sum(finite_or_zero(column).cast("decimal(38,18)")).cast("long")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return F.try_divide(part, total) * 100


def two_places(value: Column) -> Column:
    """Round the binary floating-point value to two decimal places, half to even.

    For example, 1.015 rounds to 1.01, whereas ``bround`` returns 1.02.
    """
    return F.rint(value * 100) / 100


def close_rate_pct(closed: Column, created: Column) -> Column:
    """Return the scorecard close rate as a two-decimal percentage, or 0 if nothing was created."""
    return two_places(F.coalesce(percent(closed, created), F.lit(0.0)))


def pct_label(pct: Column) -> Column:
    """Format a percentage already rounded to two decimals, such as ``100.0%`` or ``66.67%``."""
    return F.concat(pct.cast("string"), F.lit("%"))


def close_rate_band(
    pct: Column, green_min: float = GREEN_THRESHOLD, amber_min: float = AMBER_THRESHOLD
) -> Column:
    """Classify a close rate as green, amber or red."""
    return (
        F.when(pct >= green_min, "green")
        .when(pct >= amber_min, "amber")
        .otherwise("red")
    )
