"""Refresh published reports as new change feed records arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, DayRange, ReportRules
from tallydesk.functions.clock import local_day
from tallydesk.jobs import reports
from tallydesk.operators.history import get_latest_versions
from tallydesk.operators.tickets import daily_cohorts, filter_unresolved
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Table, Warehouse


def get_open_tickets_table(warehouse: Warehouse) -> Table:
    """Return the table of unresolved tickets, partitioned by creation day."""
    return warehouse.table("reports/open_tickets", partition_by="report_day")


def _get_open_tickets(updates: DataFrame, rules: ReportRules) -> DataFrame:
    open_tickets = filter_unresolved(daily_cohorts(get_latest_versions(updates), rules))
    return open_tickets.select(
        "report_day", "ticket_key", "channel", "assignee", "status_snapshot"
    )


def publish_open_tickets(
    warehouse: Warehouse, updates: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> None:
    """Build the open tickets report from the full change feed, with ``run_no`` set to 1."""
    open_tickets = _get_open_tickets(updates, rules).withColumn("run_no", F.lit(1))
    get_open_tickets_table(warehouse).replace(open_tickets, run_no=1)


def refresh_open_tickets(
    warehouse: Warehouse,
    updates: DataFrame,
    since: datetime,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the updates received at or after ``since`` and return the published report.

    Only changed tickets are recomputed. Only the partitions matching the ``created`` day of any of
    their versions are rewritten, and those get the next ``run_no``.
    """
    table = get_open_tickets_table(warehouse)
    changed_keys = (
        updates.filter(F.col("received_at") >= F.lit(since))
        .select("ticket_key")
        .distinct()
    )
    changed_keys = materialize(changed_keys)
    histories = materialize(updates.join(changed_keys, "ticket_key", "left_semi"))
    affected_days = table.partitions_of(
        histories.withColumn("report_day", local_day("created", rules.zone))
    )

    unchanged_tickets = (
        table.read(affected_days)
        .join(changed_keys, "ticket_key", "left_anti")
        .drop("run_no")
    )
    open_tickets = _get_open_tickets(histories, rules).unionByName(unchanged_tickets)
    run_no = table.notes["run_no"] + 1
    table.replace_partitions(
        open_tickets.withColumn("run_no", F.lit(run_no)), affected_days, run_no=run_no
    )
    return table.read()


def restate_ledger(
    warehouse: Warehouse,
    updates: DataFrame,
    days: DayRange,
    opening: int,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the published ledger and return it with each day's change in total as ``shift``.

    ``first_total`` is the previously published total, or null for new days.
    """
    published = reports.get_report_table(warehouse, reports.LEDGER).read()
    previous_totals = materialize(
        published.select("day", F.col("total").alias("first_total"))
    )
    return (
        reports.publish_ledger(
            warehouse, get_latest_versions(updates), days, opening, rules
        )
        .drop("started")
        .join(previous_totals, "day", "left")
        .withColumn("shift", F.col("total") - F.col("first_total"))
    )
