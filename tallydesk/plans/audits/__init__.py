"""Data quality checks on the inputs. Review these before relying on the reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallydesk.jobs.intake import PageIngestor
from tallydesk.operators import page_audits, table_audits
from tallydesk.operators.backlog import opening_differences
from tallydesk.operators.contacts import daily_figures
from tallydesk.operators.tickets import daily_cohorts
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input, read_pages
from tallydesk.sources.pages import ISSUE_PAGES, METRIC_PAGES, PAGE_SOURCES, judge_pages
from tallydesk.sources.tables import Warehouse


def landed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed API response and quarantine the rejected ones."""
    validated = PageIngestor(Warehouse.scratch(spark), data_dir).judge_all(
        *PAGE_SOURCES
    )
    return reduce(
        DataFrame.unionByName, map(page_audits.page_verdicts, validated, PAGE_SOURCES)
    )


def issue_search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the issue count of each paginated search matches its reported total."""
    validated = judge_pages(read_pages(spark, data_dir, "issue_pages"), ISSUE_PAGES)
    return page_audits.search_completeness(validated)


def metric_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours whose phone metrics need to be re-fetched."""
    validated = judge_pages(read_pages(spark, data_dir, "metric_pages"), METRIC_PAGES)
    coverages = (
        page_audits.hour_coverage(validated, days)
        for days in schedule.METRIC_FETCH_DAYS
    )
    return reduce(DataFrame.unionByName, coverages)


def issue_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: new or retyped issue fields that the declared schema would drop."""
    return page_audits.field_types(read_pages(spark, data_dir, "issue_pages"))


def ticket_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored tickets that reports would drop or count inconsistently, with the reason."""
    return table_audits.audit_tickets(read_input(spark, data_dir, "tickets"))


def unknown_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queue and agent IDs that have phone volume but are missing from the dimension tables."""
    read = partial(read_input, spark, data_dir)
    return table_audits.find_unknown_ids(
        read("contact_metrics"), read("queues"), read("agents")
    )


def report_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily totals across the reports and break down the differences."""
    read = partial(read_input, spark, data_dir)
    metrics = daily_figures(read("contact_metrics"), read("queues"))
    return table_audits.reconcile_totals(daily_cohorts(read("tickets")), metrics)


def contact_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and repeated contact deliveries to help decide when a day is ready to report."""
    return table_audits.delivery_lateness(read_input(spark, data_dir, "contacts"))


def backlog_opening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ledgers' manually entered opening balances against the stored tickets."""
    read = partial(read_input, spark, data_dir)
    first_day = schedule.LEDGER_DAYS.start
    return opening_differences(read("tickets"), read("backlog_openings"), first_day)


def outdated_stored_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickets that are missing or stale in the stored table compared with the change feed."""
    read = partial(read_input, spark, data_dir)
    return table_audits.find_outdated_tickets(read("tickets"), read("ticket_updates"))
