"""Maintenance: name normalization, source reconciliation, retention, erasure and dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.jobs import upkeep
from tallydesk.jobs.archive import archive_pages
from tallydesk.jobs.erasure import erase_customers
from tallydesk.jobs.reports import DAY_PARTITION_COLUMNS
from tallydesk.operators import names
from tallydesk.operators.tickets import daily_cohorts
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input
from tallydesk.sources.tables import Warehouse


def name_spellings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of assignees and customers, and write tickets with canonical names."""
    tickets = read_input(spark, data_dir, "tickets")
    return upkeep.merge_name_spellings(Warehouse.scratch(spark), tickets)


def scorecard_name_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily scorecard rows split by spelling variants, with the assignee's corrected band."""
    tickets = read_input(spark, data_dir, "tickets")
    return names.find_split_scorecard_rows(
        daily_cohorts(tickets), names.name_spellings(tickets), DAY_PARTITION_COLUMNS
    )


def phone_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported hourly metrics against the raw contacts and list the mismatches."""
    tables = (
        read_input(spark, data_dir, x)
        for x in ("contacts", "contact_metrics", "queues")
    )
    return upkeep.reconcile_phone_sources(Warehouse.scratch(spark), *tables)


def landed_pages_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the landed pages that still contain a current record and archive the rest."""
    return archive_pages(Warehouse.scratch(spark), data_dir)


def organization_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase former customers' tickets from all three sources, and account for every record."""
    return erase_customers(
        Warehouse.scratch(spark), data_dir, schedule.DEPARTED_CUSTOMERS
    )


def unassigned_ticket_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute unassigned open tickets evenly among assignees with relevant experience."""
    tickets = read_input(spark, data_dir, "tickets")
    return upkeep.publish_dispatch_plan(Warehouse.scratch(spark), tickets)
