"""Archive pages from the landing zone that reports no longer need.

Listings and searches are fetched repeatedly, and only the latest entry for each queue, agent,
metric or issue is used. A page with no current entries can be archived without changing any report.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.session import run_concurrently
from tallydesk.sources import pages
from tallydesk.sources.inputs import read_input, spread
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse

RETAINED = "kept"


def classify_pages(raw_df: DataFrame, source: pages.PageSource) -> DataFrame:
    """Return each page's ``current_entries`` count and ``outcome`` (unusable, kept or spent)."""
    validated_df = materialize(pages.judge_pages(spread(raw_df), source).drop("body"))
    entry_counts_df = (
        pages.current_entries(validated_df, source).groupBy("page_id").count()
    )
    outcome = (
        F.when(~pages.is_usable(F.col("verdict")), "unusable")
        .when(F.col("count") > 0, RETAINED)
        .otherwise("spent")
    )
    return validated_df.join(entry_counts_df, "page_id", "left").select(
        "page_id",
        F.zeroifnull("count").alias("current_entries"),
        outcome.alias("outcome"),
    )


def _archive_source(
    warehouse: Warehouse, pages_dir: str, file_format: str, source: pages.PageSource
) -> DataFrame:
    landing = warehouse.table(source.name)
    archive = warehouse.table(f"archive/{source.name}")
    raw_df = read_input(warehouse.spark, pages_dir, source.name, file_format)
    classified_df = raw_df.join(materialize(classify_pages(raw_df, source)), "page_id")
    to_archive_df = classified_df.filter(F.col("outcome") != RETAINED)
    # Archive pages before removing them from the landing zone so a failure cannot lose data.
    archive.append(
        to_archive_df.join(archive.read(like=to_archive_df), "page_id", "left_anti")
    )
    landing.replace(classified_df.filter(F.col("outcome") == RETAINED))
    written_df = landing.read().unionByName(archive.read())
    source_col = F.lit(source.name).alias("source")
    return written_df.select(source_col, "page_id", "current_entries", "outcome")


def archive_pages(
    warehouse: Warehouse, pages_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish retained pages to each source's table and append the rest to ``archive/<source>``.

    The warehouse can then serve as the data directory for the daily run or for this job. Page
    bodies are not modified. An interrupted run can be retried without losing pages or archiving
    duplicates. Returns the outcome of every page in the warehouse, read from the written files.
    """
    archive_source = partial(_archive_source, warehouse, pages_dir, file_format)
    jobs = [partial(archive_source, source) for source in pages.PAGE_SOURCES]
    return reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, jobs))
