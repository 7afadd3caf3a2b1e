"""Analyses of the stored tickets: unresolved work, resolution times and customer demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import customers, resolution, tickets, volume
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input


def ticket_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each of the project's tickets to its report day."""
    return tickets.daily_cohorts(read_input(spark, data_dir, "tickets"))


def ticket_ttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticket's report day, hour bucket, closed flag and time to resolve."""
    return tickets.ticket_facts(read_input(spark, data_dir, "tickets"))


def tickets_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the project's tickets per day, written channel and local hour."""
    return volume.tickets_by_hour(ticket_cohort(spark, data_dir), ["report_day"])


def oldest_unresolved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five oldest unresolved tickets per assignee, treating unassigned as one group."""
    return tickets.oldest_unresolved(
        read_input(spark, data_dir, "tickets"), schedule.AS_OF
    )


def unresolved_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up unresolved tickets by project, channel and component, including a grand total."""
    return tickets.unresolved_rollup(read_input(spark, data_dir, "tickets"))


def ttr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of resolution time, which the mean obscures."""
    return resolution.ttr_percentiles(read_input(spark, data_dir, "tickets"))


def office_hours_ttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure resolution times in business hours, excluding nights and weekends."""
    return resolution.office_hours_ttr(read_input(spark, data_dir, "tickets"))


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per channel: the share of tickets still open after each hour."""
    return resolution.survival_curves(
        read_input(spark, data_dir, "tickets"), schedule.AS_OF
    )


def transfer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly tickets are transferred out of first-level support."""
    return resolution.transfer_lags(read_input(spark, data_dir, "tickets"))


def organization_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer organizations and identify those that account for most of the workload."""
    return customers.organization_pareto(read_input(spark, data_dir, "tickets"))


def ticket_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents: bursts of tickets for the same organization and component."""
    return customers.ticket_bursts(read_input(spark, data_dir, "tickets"))


def repeat_ticket_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace repeat tickets created soon after a resolution back to their root ticket."""
    return customers.repeat_chains(read_input(spark, data_dir, "tickets"))
