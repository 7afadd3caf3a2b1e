"""Load and upsert jobs for the warehouse tables.

A merge rewrites only the affected partitions. It returns each row's outcome for the current run
but persists only the table's own columns, so merging the same pages is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE
from tallydesk.functions.clock import local_day
from tallydesk.functions.measures import all_not_null
from tallydesk.jobs.intake import PageIngestor
from tallydesk.operators.history import validity_periods
from tallydesk.operators.merges import (
    UNTOUCHED,
    merge_dimension,
    merge_metrics,
    merge_tickets,
)
from tallydesk.session import run_concurrently
from tallydesk.sources.keyed import KEY_BLOCK, append_new_rows, with_key_block
from tallydesk.sources.pages import (
    ISSUE_PAGES,
    METRIC_PAGES,
    issues_from_pages,
    results_from_pages,
)
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Table, Warehouse

# A replayed batch older than this limit is not skipped by name, but is still deduplicated.
_MAX_TRACKED_BATCHES = 100


def _with_day(metrics: DataFrame, zone: str) -> DataFrame:
    return metrics.withColumn("day", local_day("hour_start", zone))


def load_metric_results(intake: PageIngestor, zone: str = TIMEZONE) -> DataFrame:
    """Write every landed metric result as a typed row, partitioned by local day."""
    results = results_from_pages(intake.judged(METRIC_PAGES))
    df = _with_day(
        results.drop("fetched_at").withColumnRenamed("entry_no", "result_no"), zone
    )
    return intake.warehouse.publish("metric_results", df, partition_by="day").drop(
        "day"
    )


def load_issues(intake: PageIngestor) -> DataFrame:
    """Write every landed issue as a flat row of ticket columns."""
    issues = issues_from_pages(intake.judged(ISSUE_PAGES))
    df = issues.drop("fetched_at").withColumnRenamed("entry_no", "issue_no")
    return intake.warehouse.publish("issues", df)


def _refresh_dimension(
    table: Table, source_df: DataFrame, key: str, name: str, initial: DataFrame | None
) -> DataFrame:
    target_df = (
        table.read(like=source_df) if table.exists or initial is None else initial
    )
    merged_df = materialize(merge_dimension(target_df, source_df, key, name))
    table.replace(merged_df.select(key, name))
    return merged_df


def refresh_queues(intake: PageIngestor, initial: DataFrame | None = None) -> DataFrame:
    """Merge the listed standard queues into the ``queues`` table, seeded from ``initial``."""
    table = intake.warehouse.table("queues")
    return _refresh_dimension(table, intake.queues(), "queue_id", "queue_name", initial)


def refresh_agents(intake: PageIngestor, initial: DataFrame | None = None) -> DataFrame:
    """Merge the listed agents into the ``agents`` table, seeded from ``initial``."""
    table = intake.warehouse.table("agents")
    return _refresh_dimension(table, intake.agents(), "agent_id", "username", initial)


def _upsert(
    table: Table,
    with_partition: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    source_df: DataFrame,
    initial: DataFrame | None,
) -> DataFrame:
    """Upsert into the affected partitions and return the full table with this run's ``outcome``."""
    if initial is not None and not table.exists:
        table.replace(with_partition(initial))
    source_df = materialize(with_partition(source_df))
    affected_partitions = table.partitions_of(source_df)
    merged_df = materialize(
        merge(table.read(affected_partitions, like=source_df), source_df)
    )
    table.replace_partitions(
        with_partition(merged_df.drop("outcome")), affected_partitions
    )

    unaffected_df = table.read(set(table.partitions) - set(table.last_written)).drop(
        table.partition_by
    )
    return merged_df.unionByName(unaffected_df.withColumn("outcome", F.lit(UNTOUCHED)))


def upsert_tickets(intake: PageIngestor, initial: DataFrame | None = None) -> DataFrame:
    """Upsert the fetched issues into the ``tickets`` table, seeded from ``initial``.

    An older snapshot never overwrites a newer one. Issues without a key are quarantined.
    """
    null_key_issues = issues_from_pages(intake.judged(ISSUE_PAGES)).filter(
        ~all_not_null("ticket_key")
    )
    intake.warehouse.table("quarantine/issues").replace(
        null_key_issues.withColumn("reason", F.lit("no_key"))
    )
    table = intake.warehouse.table("tickets", partition_by=KEY_BLOCK)
    return _upsert(table, with_key_block, merge_tickets, intake.tickets(), initial)


def upsert_metrics(
    intake: PageIngestor, initial: DataFrame | None = None, zone: str = TIMEZONE
) -> DataFrame:
    """Upsert the fetched metrics into the ``contact_metrics`` table, seeded from ``initial``."""
    table = intake.warehouse.table("contact_metrics", partition_by="day")
    return _upsert(
        table, partial(_with_day, zone=zone), merge_metrics, intake.metrics(), initial
    )


def _get_contact_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    contacts_table = warehouse.table("contacts", partition_by="queued_day")
    return contacts_table, warehouse.table("quarantine/contacts")


def _load_batch(table: Table, contacts: DataFrame, name: str) -> None:
    completed_batches = table.notes.get("batches", [])
    if name not in completed_batches:
        append_new_rows(
            table,
            contacts.withColumn("batch", F.lit(name)),
            "contact_id",
            batches=[*completed_batches, name][-_MAX_TRACKED_BATCHES:],
            first_batch=table.notes.get("first_batch", name),
        )


def load_contacts(
    warehouse: Warehouse, batch_df: DataFrame, name: str, zone: str = TIMEZONE
) -> None:
    """Load a named batch of contacts, deduplicated and partitioned by queued day.

    Contacts missing a timestamp or a queue are quarantined. Each table records the batch name with
    its rows, so rerunning a completed or partially completed batch is idempotent.
    """
    reason = F.when(~all_not_null("queued_at"), "no_queued_at").when(
        ~all_not_null("queue_id"), "no_queue_id"
    )
    contacts = batch_df.withColumn("queued_day", local_day("queued_at", zone))
    valid_df = contacts.filter(all_not_null("queued_at", "queue_id"))
    invalid_df = contacts.withColumn("reason", reason).filter(all_not_null("reason"))
    contacts_table, quarantine_table = _get_contact_tables(warehouse)
    run_concurrently(
        warehouse.spark,
        [
            partial(_load_batch, contacts_table, valid_df, name),
            partial(_load_batch, quarantine_table, invalid_df, name),
        ],
    )


def count_stored_contacts(warehouse: Warehouse) -> DataFrame:
    """Count the contacts loaded, quarantined and loaded by the first batch, per queued day."""
    contacts_table, quarantine_table = _get_contact_tables(warehouse)
    is_valid = ~all_not_null("reason")
    is_first_batch = F.col("batch") == contacts_table.notes["first_batch"]
    return (
        contacts_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .groupBy("queued_day")
        .agg(
            F.count_if(is_valid).alias("loaded"),
            F.count_if(~is_valid).alias("quarantined"),
            F.count_if(is_valid & is_first_batch).alias("first_batch"),
        )
    )


def build_ticket_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Write the ``ticket_history`` table. Versions without a timestamp are quarantined."""
    invalid_df = updates.filter(~all_not_null("updated")).distinct()
    warehouse.table("quarantine/ticket_updates").replace(
        invalid_df.withColumn("reason", F.lit("no_updated"))
    )
    return warehouse.publish("ticket_history", validity_periods(updates))
