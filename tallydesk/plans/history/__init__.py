"""Analyses of the ticket change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.jobs.loads import build_ticket_history
from tallydesk.operators import history
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input
from tallydesk.sources.tables import Warehouse


def ticket_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticket's status and assignee history (SCD Type 2) for point-in-time reporting."""
    updates = read_input(spark, data_dir, "ticket_updates")
    return build_ticket_history(Warehouse.scratch(spark), updates)


def scorecard_as_of_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild past scorecards as of the end of each day and compare them with current values."""
    return history.day_end_scorecards(read_input(spark, data_dir, "ticket_updates"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ticket status transitions and the time spent in the preceding status."""
    return history.status_transitions(read_input(spark, data_dir, "ticket_updates"))


def status_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per status at the end of every day to identify bottlenecks."""
    updates = read_input(spark, data_dir, "ticket_updates")
    return history.daily_status_counts(updates, schedule.HISTORY)


def time_to_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long tickets remain unassigned, which the scorecards do not capture."""
    return history.assignment_waits(read_input(spark, data_dir, "ticket_updates"))


def reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reopen rate per assignee to complement the close rate."""
    return history.reopen_rates(read_input(spark, data_dir, "ticket_updates"))


def agent_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrently open tickets per assignee."""
    return history.peak_loads(read_input(spark, data_dir, "ticket_updates"))


def handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assignees by how likely reassigned tickets are to end up with them."""
    return history.handoff_ranks(read_input(spark, data_dir, "ticket_updates"))


def service_clock_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and assignee of each SLA breach, excluding time spent waiting on customers."""
    updates = read_input(spark, data_dir, "ticket_updates")
    return history.service_clocks(updates, schedule.AS_OF, schedule.SERVICE_TARGET)
