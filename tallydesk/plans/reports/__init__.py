"""Publish the six support reports from landed pages, and run backfills and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.config import start_of_day_utc
from tallydesk.jobs import reports, revisions
from tallydesk.jobs.backfill import backfill, count_published_rows
from tallydesk.jobs.daily import run_daily_reports
from tallydesk.jobs.intake import IncrementalPageIngestor, PageIngestor
from tallydesk.operators import contacts, scorecards, tickets, volume
from tallydesk.operators.history import get_latest_versions
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input
from tallydesk.sources.pages import ISSUE_PAGES, METRIC_PAGES, QUEUE_PAGES
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse


def daily_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports for one run date and return a summary of the output files."""
    ingestor = IncrementalPageIngestor(Warehouse.scratch(spark), data_dir)
    return run_daily_reports(
        ingestor, schedule.RUN_DATE, schedule.LEDGER_DAYS, schedule.OPENING_BACKLOG
    )


def contacts_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the phone queues by daily contact volume."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    ingestor.judge_all(QUEUE_PAGES, METRIC_PAGES)
    metrics = contacts.daily_figures(ingestor.metrics(), ingestor.queues())
    report = contacts.contacts_by_queue(metrics, reports.DAY_PARTITION_COLUMNS)
    return reports.publish_report(ingestor.warehouse, reports.QUEUES, report)


def backlog_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running backlog from created and resolved ticket counts."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    days = schedule.LEDGER_DAYS.as_of(schedule.RUN_DATE)
    opening_balance = schedule.OPENING_BACKLOG
    return reports.publish_ledger(
        ingestor.warehouse, ingestor.tickets(), days, opening_balance
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each assignee on close rate and resolution time for each day's tickets."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    report = scorecards.agent_scorecard(
        tickets.daily_cohorts(ingestor.tickets()), reports.DAY_PARTITION_COLUMNS
    )
    return reports.publish_report(ingestor.warehouse, reports.SCORECARD, report)


def unresolved_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's unresolved tickets per intake channel."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    report = tickets.unresolved_by_channel(
        tickets.daily_cohorts(ingestor.tickets()), reports.DAY_PARTITION_COLUMNS
    )
    return reports.publish_report(ingestor.warehouse, reports.CHANNELS, report)


def hourly_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's incoming volume by channel and time of day."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    ingestor.judge_all(QUEUE_PAGES, METRIC_PAGES, ISSUE_PAGES)
    created_tickets = ingestor.tickets().select("project", "channel", "created")
    cohorts = materialize(tickets.daily_cohorts(created_tickets))
    metrics = contacts.daily_figures(ingestor.metrics(), ingestor.queues())
    days = cohorts.select(*reports.DAY_PARTITION_COLUMNS).distinct()
    report = volume.pivot_day_parts(volume.channel_hours(cohorts, metrics, days))
    return reports.publish_report(ingestor.warehouse, reports.VOLUME, report)


def unresolved_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's unresolved tickets as CSV and read the export back."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    report = tickets.unresolved_details(
        tickets.daily_cohorts(ingestor.tickets()), reports.DAY_PARTITION_COLUMNS
    )
    return reports.publish_report(ingestor.warehouse, reports.DETAILS, report)


def report_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily reports in two runs: the first stops halfway and the second resumes."""
    warehouse = Warehouse.scratch(spark)
    table_names = "tickets", "contact_metrics", "queues"
    tables = [read_input(spark, data_dir, name) for name in table_names]
    days_per_step = len(schedule.HISTORY) // 2
    backfill(
        warehouse, *tables, schedule.HISTORY, days_per_step=days_per_step, max_steps=1
    )
    backfill(warehouse, *tables, schedule.HISTORY, days_per_step=days_per_step)
    return count_published_rows(warehouse)


def report_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish open tickets by day, then overwrite only the partitions affected by later updates."""
    warehouse = Warehouse.scratch(spark)
    updates = read_input(spark, data_dir, "ticket_updates")
    published_at = schedule.OPEN_TICKETS_PUBLISHED_AT
    initial_updates = updates.filter(F.col("received_at") < F.lit(published_at))
    revisions.publish_open_tickets(warehouse, initial_updates)
    return revisions.refresh_open_tickets(warehouse, updates, since=published_at)


def backlog_ledger_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger as of the run date, then restate it with all later updates."""
    warehouse = Warehouse.scratch(spark)
    updates = read_input(spark, data_dir, "ticket_updates")
    days = schedule.LEDGER_DAYS
    opening_balance = schedule.OPENING_BACKLOG
    initial_updates = updates.filter(
        F.col("received_at") < F.lit(start_of_day_utc(schedule.RUN_DATE))
    )
    reports.publish_ledger(
        warehouse,
        get_latest_versions(initial_updates),
        days.as_of(schedule.RUN_DATE),
        opening_balance,
    )
    return revisions.restate_ledger(warehouse, updates, days, opening_balance)
