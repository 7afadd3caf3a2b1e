"""Erase former customers from the stored tickets, the change feed and the landed pages.

A *record* is a ticket, a ticket version or an issue on a valid page. If any record of a ticket
references a customer, all of that ticket's records are deleted from all three sources, because a
version from before the organization was populated is just as sensitive. Invalid pages cannot be
inspected, so their bodies are erased too.

Nothing is quarantined, and only keys and positions are written to scratch storage.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.measures import all_not_null
from tallydesk.functions.text import fold, normalize_names, remove_json_entries_column
from tallydesk.session import run_concurrently
from tallydesk.sources.inputs import read_input, spread
from tallydesk.sources.pages import (
    ISSUE_PAGES,
    is_usable,
    issues_from_pages,
    judge_pages,
)
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse

ROW_SOURCES = ("tickets", "ticket_updates")
SOURCES = (*ROW_SOURCES, ISSUE_PAGES.name)


class UnsafeFolderError(ValueError):
    """The output folder contains tables whose superseded files would retain the erased data."""


def _union_sources(
    source_dfs: dict[str, DataFrame], issues: DataFrame, *columns: str
) -> DataFrame:
    records = {name: source_dfs[name].select(*columns) for name in ROW_SOURCES}
    tagged_dfs = (
        df.withColumn("source", F.lit(name))
        for name, df in (records | {ISSUE_PAGES.name: issues}).items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _build_record_inventory(
    source_dfs: dict[str, DataFrame], names: list[str]
) -> DataFrame:
    """Return one row per record and per page without issues. ``naming`` flags customer matches."""
    issues = (
        judge_pages(spread(source_dfs[ISSUE_PAGES.name]), ISSUE_PAGES)
        .select(
            "page_id", "verdict", F.posexplode_outer("entries").alias("place", "issue")
        )
        .select(
            "page_id",
            is_usable(F.col("verdict")).alias("usable"),
            (F.col("place") + 1).alias("entry_no"),
            F.col("issue.key").alias("ticket_key"),
            F.col("issue.fields.customfield_10002.name").alias("listed"),
        )
    )
    records = _union_sources(source_dfs, issues, "ticket_key", "organization")
    organizations = normalize_names(F.coalesce("listed", F.array("organization")))
    is_match = F.exists(
        "organizations", lambda name: F.trim(name).isin(names)
    ).eqNullSafe(True)
    return records.withColumn("organizations", organizations).select(
        "source",
        "ticket_key",
        "page_id",
        "usable",
        "entry_no",
        is_match.alias("naming"),
    )


def _erase_from_pages(
    raw_pages: DataFrame, inventory: DataFrame, keys_to_erase: DataFrame
) -> DataFrame:
    issues = inventory.filter(all_not_null("page_id")).join(
        keys_to_erase, "ticket_key", "left"
    )
    erased_entries = F.collect_list(
        F.when(F.col("naming") | F.col("doomed"), F.col("entry_no"))
    )
    changes = issues.groupBy("page_id", "usable").agg(erased_entries.alias("erased"))
    affected_pages = materialize(
        changes.filter(~F.col("usable") | (F.size("erased") > 0))
    )
    entry_numbers = F.when(F.col("usable"), F.col("erased"))
    valid_body = F.when(F.coalesce("usable", F.lit(True)), F.col("body"))
    body = remove_json_entries_column(
        valid_body, ISSUE_PAGES.list_member, entry_numbers
    )
    return (
        raw_pages.join(affected_pages, "page_id", "left")
        .withColumn("body", body)
        .select(*raw_pages.columns)
    )


def _build_erasure_audit(
    inventory: DataFrame, output_dfs: dict[str, DataFrame]
) -> DataFrame:
    before = inventory.filter(~all_not_null("page_id") | all_not_null("entry_no"))
    issues = issues_from_pages(
        judge_pages(spread(output_dfs[ISSUE_PAGES.name]), ISSUE_PAGES)
    )
    after = _union_sources(output_dfs, issues.select("ticket_key"), "ticket_key")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("source", "ticket_key")
        .agg(
            F.count("naming").alias("n_before"),
            F.count_if("naming").alias("n_naming"),
            F.count_if(~all_not_null("naming")).alias("n_after"),
        )
    )


def erase_customers(
    warehouse: Warehouse,
    data_dir: str,
    customers: Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Publish copies of the three sources with the customers removed, and audit every record.

    Name matching ignores case, Unicode normalization form and surrounding spaces. Every page is
    retained, with its remaining content preserved verbatim. Deleting the inputs is left to their
    owner. An interrupted run can be retried, but a warehouse containing copies that did not come
    from this request is rejected, since it would retain their files.

    Returns, per ``source`` and ``ticket_key``, the number of input records, records that reference
    a customer, and records in the written copies. Issues without a key form a single group.
    """
    names = sorted({fold(customer).strip(" ") for customer in customers})
    request_hash = hashlib.sha256(json.dumps(names).encode()).hexdigest()
    targets = {name: warehouse.table(name) for name in SOURCES}
    for table in targets.values():
        if table.exists and table.notes.get("erasure") != request_hash:
            raise UnsafeFolderError(
                f"{table.path} is not from this erasure; choose a new folder"
            )

    source_dfs = {
        name: read_input(warehouse.spark, data_dir, name, file_format)
        for name in SOURCES
    }
    inventory = materialize(_build_record_inventory(source_dfs, names))
    matches = inventory.filter(F.col("naming") & all_not_null("ticket_key"))
    keys_to_erase = materialize(
        matches.select("ticket_key", F.lit(True).alias("doomed")).distinct()
    )
    cleaned_dfs = {
        name: source_dfs[name]
        .join(keys_to_erase, "ticket_key", "left_anti")
        .select(*source_dfs[name].columns)
        for name in ROW_SOURCES
    } | {
        ISSUE_PAGES.name: _erase_from_pages(
            source_dfs[ISSUE_PAGES.name], inventory, keys_to_erase
        )
    }
    writes = [
        partial(targets[name].replace, cleaned_dfs[name], erasure=request_hash)
        for name in SOURCES
    ]
    run_concurrently(warehouse.spark, writes)
    return _build_erasure_audit(
        inventory, {name: table.read() for name, table in targets.items()}
    )
