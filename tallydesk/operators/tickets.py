"""Ticket filters and reports on unresolved tickets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, TIMEZONE, DayRange, ReportRules
from tallydesk.functions.clock import in_day_range, elapsed_hours, local_day, local_hour
from tallydesk.functions.labels import day_part
from tallydesk.functions.measures import is_resolved, all_not_null
from tallydesk.operators.picking import top_n_per_key, row_number, with_group_size
from tallydesk.sources.schemas import TICKET_COLUMNS

DETAIL_COLUMNS = (*(name for name in TICKET_COLUMNS if name != "project"), "ttr_hours")


def daily_cohorts(
    tickets: DataFrame, rules: ReportRules = DEFAULT_RULES, days: DayRange | None = None
) -> DataFrame:
    """Filter to the project's tickets and add ``report_day``, the local creation date.

    Each daily report covers the tickets created that day. If ``days`` is None, all days are kept.
    """
    created = (
        all_not_null("created")
        if days is None
        else in_day_range("created", days, rules.zone)
    )
    in_scope = tickets.filter((F.col("project") == rules.project) & created)
    return in_scope.withColumn("report_day", local_day("created", rules.zone))


def with_ttr(tickets: DataFrame) -> DataFrame:
    """Add ``ttr_hours``, the elapsed time to resolve (TTR). Negative values are preserved."""
    return tickets.withColumn("ttr_hours", elapsed_hours("created", "resolved"))


def filter_unresolved(tickets: DataFrame) -> DataFrame:
    """Return tickets whose status is not closed, even if they have a resolution time."""
    return tickets.filter(~is_resolved())


def filter_closed_with_ttr(tickets: DataFrame) -> DataFrame:
    """Return closed tickets with a non-null ``ttr_hours``."""
    return with_ttr(tickets.filter(is_resolved() & all_not_null("created", "resolved")))


def usable_resolutions(tickets: DataFrame) -> DataFrame:
    """Return closed tickets with a non-null, non-negative ``ttr_hours``."""
    return filter_closed_with_ttr(tickets).filter(F.col("ttr_hours") >= 0)


def filter_by_channels(tickets: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return tickets whose channel exactly matches one of ``channels``."""
    return tickets.filter(F.col("channel").isin(*channels))


def ticket_facts(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Return each ticket's local creation date, hour and day part, resolved flag and TTR."""
    enriched = with_ttr(tickets).withColumn("local_hour", local_hour("created", zone))
    return enriched.select(
        "ticket_key",
        local_day("created", zone).alias("report_day"),
        "local_hour",
        day_part(F.col("local_hour")).alias("day_part"),
        is_resolved().alias("is_resolved"),
        "ttr_hours",
    )


def unresolved_by_channel(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count unresolved tickets per non-null channel, with ``row_no`` 1 for the highest count."""
    return (
        filter_unresolved(cohort)
        .filter(all_not_null("channel"))
        .groupBy(*by, "channel")
        .agg(F.count("*").alias("unresolved_count"))
        .withColumn("row_no", row_number(by, F.desc("unresolved_count"), "channel"))
    )


def unresolved_details(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return detail rows for unresolved tickets, including TTR where available."""
    return with_ttr(filter_unresolved(cohort)).select(*by, *DETAIL_COLUMNS)


def oldest_unresolved(
    tickets: DataFrame, as_of: datetime, per_assignee: int = 5
) -> DataFrame:
    """Return the oldest unresolved tickets per assignee. Unassigned tickets form one group."""
    backlog = filter_unresolved(tickets).filter(F.col("created") < F.lit(as_of))
    oldest = top_n_per_key(
        backlog, ["assignee"], ["created", "ticket_key"], per_assignee, "row_no"
    )
    return with_group_size(oldest, backlog, ["assignee"], "waiting").select(
        "assignee",
        "row_no",
        "ticket_key",
        elapsed_hours("created", F.lit(as_of)).alias("age_hours"),
        "waiting",
    )


def unresolved_rollup(
    tickets: DataFrame, levels: Sequence[str] = ("project", "channel", "component")
) -> DataFrame:
    """Roll up counts of tickets, unresolved tickets and organizations with unresolved tickets.

    ``depth`` is the number of levels a row is grouped by, which distinguishes a subtotal from a
    null grouping value.
    """
    unresolved_org = F.when(~is_resolved(), F.col("organization")).alias(
        "waiting_organization"
    )
    # Pre-aggregate because a rollup duplicates its input once per level.
    counts = tickets.groupBy(*levels, unresolved_org).agg(
        F.count("*").alias("n_tickets"), F.count_if(~is_resolved()).alias("unresolved")
    )
    return (
        counts.rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_tickets").alias("n_tickets"),
            F.sum("unresolved").alias("unresolved"),
            F.count_distinct("waiting_organization").alias("organizations"),
        )
        .select("depth", *levels, "n_tickets", "unresolved", "organizations")
    )
