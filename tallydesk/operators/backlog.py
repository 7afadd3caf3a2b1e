"""Track daily changes in the number of open tickets.

Here a ticket leaves the backlog at its resolution time, regardless of status. Tickets are always
aggregated to one row per key and day first, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import (
    DEFAULT_RULES,
    TIMEZONE,
    DayRange,
    ReportRules,
    start_of_day_utc,
)
from tallydesk.functions.clock import in_day_range, local_day
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.spines import for_each_day, single_row

# Inclusive age ranges in calendar days; the last one has no upper bound.
AGE_BANDS = {
    "age_0": (0, 0),
    "age_1_6": (1, 6),
    "age_7_29": (7, 29),
    "age_30_up": (30, None),
}

_FLOWS = ("created", "resolved")


def daily_flows(
    tickets: DataFrame,
    keys: Sequence[str] = (),
    zone: str = TIMEZONE,
    days: DayRange | None = None,
) -> DataFrame:
    """Count tickets ``created`` and ``resolved`` on each ``day`` with activity, in one scan."""
    if days is not None:
        tickets = tickets.filter(
            in_day_range("created", days, zone) | in_day_range("resolved", days, zone)
        )
    events = tickets.unpivot(list(keys), list(_FLOWS), "flow", "at")
    return (
        events.filter(
            all_not_null("at") if days is None else in_day_range("at", days, zone)
        )
        .groupBy(*keys, local_day("at", zone).alias("day"))
        .agg(*(F.count_if(F.col("flow") == flow).alias(flow) for flow in _FLOWS))
    )


def running_balance(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute daily ``started`` and ``total`` balances from ``opening``; both can be negative."""
    net = F.col("created") - F.col("resolved")
    total = F.col("opening") + F.sum(net).over(Window.partitionBy(*keys).orderBy("day"))
    return flows.withColumn("total", total).select(
        *keys, "day", (F.col("total") - net).alias("started"), *_FLOWS, "total"
    )


def ledgers_from_flows(
    flows: DataFrame, openings: DataFrame, days: DayRange
) -> DataFrame:
    """Build a ledger covering every day in ``days`` for each row of ``openings``.

    The columns of ``openings`` other than ``opening`` are the ledger's keys. ``flows`` may contain
    multiple rows per key and day, which are summed.
    """
    keys = [name for name in openings.columns if name != "opening"]
    joined = for_each_day(openings, days).join(flows, [*keys, "day"], "left")
    daily_totals = joined.groupBy(*keys, "opening", "day").agg(
        *(F.coalesce(F.sum(flow), F.lit(0)).alias(flow) for flow in _FLOWS)
    )
    return running_balance(daily_totals, keys)


def project_ledgers(
    tickets: DataFrame, openings: DataFrame, days: DayRange, zone: str = TIMEZONE
) -> DataFrame:
    """Build a ledger for each ``project`` in ``openings`` from its ``opening`` balance."""
    return ledgers_from_flows(
        daily_flows(tickets, ["project"], zone, days), openings, days
    )


def backlog_ledger(
    tickets: DataFrame, days: DayRange, opening: int, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the project's ledger sorted by day. Use ``DayRange.as_of`` to stop at the run date.

    With one project the running total uses a single-partition window, but over one row per day.
    """
    openings = single_row(tickets.sparkSession).select(
        F.lit(rules.project).alias("project"),
        F.lit(opening).cast("long").alias("opening"),
    )
    in_project = tickets.filter(F.col("project") == rules.project)
    return (
        project_ledgers(in_project, openings, days, rules.zone)
        .drop("project")
        .orderBy("day")
    )


def organization_ledgers(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Compute each organization's backlog (from zero) and running peak on days with activity."""
    keys = ["organization"]
    flows = daily_flows(tickets.filter(all_not_null(*keys)), keys, zone).withColumn(
        "opening", F.lit(0)
    )
    peak = F.max("total").over(Window.partitionBy(*keys).orderBy("day"))
    return running_balance(flows, keys).withColumn("peak_total", peak)


def _is_unresolved_at(timestamp: Column) -> Column:
    return F.col("resolved").isNull() | (F.col("resolved") >= timestamp)


def opening_differences(
    tickets: DataFrame, openings: DataFrame, first_day: date, zone: str = TIMEZONE
) -> DataFrame:
    """Reconcile each project's manual ``opening`` with tickets open at the start of ``first_day``.

    Every ledger total is off by ``difference``, which is null for projects not in ``openings``.
    """
    day_start = F.lit(start_of_day_utc(first_day, zone))
    was_open = (F.col("created") < day_start) & _is_unresolved_at(day_start)
    grouped = tickets.filter(all_not_null("project")).groupBy("project")
    return (
        openings.join(
            grouped.agg(F.count_if(was_open).alias("open_tickets")), "project", "full"
        )
        .fillna(0, ["open_tickets"])
        .withColumn("difference", F.col("opening") - F.col("open_tickets"))
    )


def open_at_day_end(
    tickets: DataFrame, keys: Sequence[str], days: DayRange, zone: str
) -> DataFrame:
    """Return the ``total`` open tickets per key at the end of each ``day``, omitting zeros.

    To avoid exploding each ticket into one row per open day, a key's balance is computed only on
    the days when it changes and then forward-filled until the next change.
    """
    start, end = map(F.lit, days.bounds(zone))
    clamped_resolved = F.when(
        all_not_null("resolved"), F.greatest("created", "resolved")
    )
    open_in_range = tickets.filter((F.col("created") < end) & _is_unresolved_at(start))
    flows = daily_flows(
        open_in_range.withColumn("resolved", clamped_resolved), keys, zone
    )
    next_change = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return (
        running_balance(flows.withColumn("opening", F.lit(0)), keys)
        .withColumn("first_day", F.greatest("day", F.lit(days.start)))
        .withColumn("last_day", F.date_sub(F.least(next_change, F.lit(days.end)), 1))
        .filter((F.col("total") > 0) & (F.col("first_day") <= F.col("last_day")))
        .select(
            *keys, F.explode(F.sequence("first_day", "last_day")).alias("day"), "total"
        )
    )


def backlog_ages(tickets: DataFrame, days: DayRange, zone: str = TIMEZONE) -> DataFrame:
    """Count each project's open tickets at the end of each day, bucketed by ``AGE_BANDS``."""
    age = F.datediff("day", "created_day")
    bands = {
        name: age >= low if high is None else age.between(low, high)
        for name, (low, high) in AGE_BANDS.items()
    }
    with_created_day = tickets.withColumn("created_day", local_day("created", zone))
    return (
        open_at_day_end(with_created_day, ["project", "created_day"], days, zone)
        .groupBy("project", "day")
        .agg(
            F.sum("total").alias("open_tickets"),
            *(
                F.sum(F.when(in_band, F.col("total")).otherwise(0)).alias(name)
                for name, in_band in bands.items()
            ),
            F.max(age).alias("oldest_days"),
        )
    )
