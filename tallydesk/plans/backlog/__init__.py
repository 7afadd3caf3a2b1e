"""Backlog queries over the full stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.labels import day_label
from tallydesk.operators import backlog
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets created and resolved per project and day."""
    flows = backlog.daily_flows(read_input(spark, data_dir, "tickets"), ["project"])
    label = day_label("day").alias("day_label")
    return flows.select("project", "day", label, "created", "resolved")


def backlog_ledger_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog ledger for every project, starting from its own opening balance."""
    tickets = read_input(spark, data_dir, "tickets")
    opening_balances = read_input(spark, data_dir, "backlog_openings")
    return backlog.project_ledgers(
        tickets, opening_balances, schedule.PROJECT_LEDGER_DAYS
    )


def backlog_age_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each project's open tickets at the end of every day."""
    return backlog.backlog_ages(
        read_input(spark, data_dir, "tickets"), schedule.HISTORY
    )


def organization_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running backlog for every customer organization."""
    return backlog.organization_ledgers(read_input(spark, data_dir, "tickets"))
