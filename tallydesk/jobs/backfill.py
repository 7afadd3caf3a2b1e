"""Resumable backfill of the daily reports from historical data."""

from __future__ import annotations

import functools
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, DayRange, ReportRules
from tallydesk.jobs import reports
from tallydesk.operators.spines import day_spine
from tallydesk.sources.tables import Table, Warehouse

DAYS_PER_BATCH = 31

_ROW_COUNT_COLUMNS = {
    reports.SCORECARD: "scorecard_rows",
    reports.DETAILS: "detail_rows",
    reports.CHANNELS: "channel_rows",
    reports.VOLUME: "volume_rows",
    reports.QUEUES: "queue_rows",
}


def completed_days(warehouse: Warehouse) -> Table:
    """Return the checkpoint table listing each ``report_day`` with all five reports published."""
    return warehouse.table("completed_days")


def _batch_day_ranges(
    pending_days: Iterable[date], days_per_step: int
) -> list[DayRange]:
    """Group ascending dates into contiguous ranges of at most ``days_per_step`` days."""
    batches: list[DayRange] = []
    for day in pending_days:
        can_extend = (
            bool(batches)
            and batches[-1].end == day
            and len(batches[-1]) < days_per_step
        )
        batches.append(
            DayRange.through(batches.pop().start if can_extend else day, day)
        )
    return batches


def backfill(
    warehouse: Warehouse,
    tickets: DataFrame,
    metrics: DataFrame,
    queues: DataFrame,
    days: DayRange,
    rules: ReportRules = DEFAULT_RULES,
    days_per_step: int = DAYS_PER_BATCH,
    max_steps: int | None = None,
) -> list[DayRange]:
    """Publish reports for the incomplete dates in ``days`` and return the processed batches.

    Each batch covers multiple days with one Spark job per report. Its days are checkpointed only
    after all five reports are published, so a restart skips completed days and reprocesses the
    interrupted batch. ``max_steps`` limits the batches per run, e.g. to fit a maintenance window.
    """
    checkpoint = completed_days(warehouse)
    completed = (
        {row["report_day"] for row in checkpoint.read().collect()}
        if checkpoint.exists
        else set()
    )
    batches = _batch_day_ranges(
        (day for day in days if day not in completed), days_per_step
    )[:max_steps]
    for batch in batches:
        reports.publish_days(warehouse, tickets, metrics, queues, batch, rules)
        checkpoint.append(day_spine(warehouse.spark, batch, "report_day"))
    return batches


def count_published_rows(warehouse: Warehouse) -> DataFrame:
    """Return each report's published row count for every completed day."""
    completed_days_df = completed_days(warehouse).read()
    labelled_dfs = (
        reports.get_report_table(warehouse, name)
        .read(like=completed_days_df)
        .select("report_day", F.lit(label).alias("of"))
        for name, label in _ROW_COUNT_COLUMNS.items()
    )
    counts_df = (
        functools.reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("report_day")
        .agg(
            *(
                F.count_if(F.col("of") == label).alias(label)
                for label in _ROW_COUNT_COLUMNS.values()
            )
        )
    )
    return completed_days_df.join(counts_df, "report_day", "left").fillna(0)
