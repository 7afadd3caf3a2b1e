"""Load landed API pages and contact batches into typed warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.jobs import loads
from tallydesk.jobs.intake import PageIngestor
from tallydesk.plans import schedule
from tallydesk.sources.inputs import append_input, read_input, read_pages
from tallydesk.sources.scratch import temporary_folder
from tallydesk.sources.tables import Warehouse


def _prepare_json_lines_intake(
    spark: SparkSession, data_dir: str, name: str
) -> PageIngestor:
    landing_dir = temporary_folder(spark, "inbox")
    append_input(read_pages(spark, data_dir, name), landing_dir, name, "json")
    return PageIngestor(Warehouse.scratch(spark), landing_dir, "json")


def metric_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metric responses from JSON Lines files into a typed table of hourly metrics."""
    return loads.load_metric_results(
        _prepare_json_lines_intake(spark, data_dir, "metric_pages")
    )


def issue_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load issue search responses from JSON Lines files into a flat ticket table."""
    return loads.load_issues(_prepare_json_lines_intake(spark, data_dir, "issue_pages"))


def queue_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched standard queues into a copy of the queue dimension."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    return loads.refresh_queues(ingestor, read_input(spark, data_dir, "queues"))


def agent_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched phone agents into a copy of the agent dimension."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    return loads.refresh_agents(ingestor, read_input(spark, data_dir, "agents")).drop(
        "old_name"
    )


def ticket_pages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched issues into a copy of the tickets table, keeping the latest snapshots."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    return loads.upsert_tickets(ingestor, read_input(spark, data_dir, "tickets"))


def contact_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-fetched hourly metrics into a copy of the metrics table without double counting."""
    ingestor = PageIngestor(Warehouse.scratch(spark), data_dir)
    return loads.upsert_metrics(
        ingestor, read_input(spark, data_dir, "contact_metrics")
    )


def contacts_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate two overlapping contact batches, then count stored contacts per day."""
    warehouse = Warehouse.scratch(spark)
    contacts = read_input(spark, data_dir, "contacts")
    exported_at = F.col("exported_at")
    overlap_start, overlap_end = schedule.REDELIVERED_DAY.bounds()
    loads.load_contacts(
        warehouse, contacts.filter(exported_at < F.lit(overlap_end)), "first"
    )
    loads.load_contacts(
        warehouse, contacts.filter(exported_at >= F.lit(overlap_start)), "second"
    )
    return loads.count_stored_contacts(warehouse)
