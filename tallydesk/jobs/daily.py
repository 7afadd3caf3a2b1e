"""Daily batch job that builds and publishes the six reports from landed pages."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, DayRange, ReportRules
from tallydesk.functions.clock import in_day_range
from tallydesk.functions.labels import DAY_PARTS
from tallydesk.jobs import reports
from tallydesk.jobs.intake import PageIngestor
from tallydesk.session import run_concurrently
from tallydesk.sources.pages import PAGE_SOURCES
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse


def _summarize_published_reports(
    warehouse: Warehouse, report_day: DayRange
) -> DataFrame:
    control_totals = {
        reports.LEDGER: F.max_by("total", "day"),
        reports.QUEUES: F.sum("contacts_queued"),
        reports.SCORECARD: F.sum("tickets_created"),
        reports.CHANNELS: F.sum("unresolved_count"),
        reports.VOLUME: F.sum(sum(F.col(part) for part in DAY_PARTS)),
        reports.DETAILS: F.count("ttr_hours"),
    }
    summary_dfs = (
        reports.get_report_table(warehouse, name)
        .read(None if name == reports.LEDGER else report_day)
        .agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            F.coalesce(total, F.lit(0)).alias("total"),
        )
        for name, total in control_totals.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def run_daily_reports(
    ingestor: PageIngestor,
    run_date: date,
    ledger_days: DayRange,
    opening_backlog: int,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the previous day's five reports and the backlog ledger as of ``run_date``.

    All four page sources are validated before any report is written. Each report is overwritten
    atomically, so an interrupted run leaves no partial report and the next run completes the set.
    The ``run_manifest`` table is written last and returned. It contains each report's row count
    and control total, computed from the published files.
    """
    warehouse = ingestor.warehouse
    spark = ingestor.warehouse.spark
    ingestor.judge_all(*PAGE_SOURCES)

    report_day = DayRange.day_before(run_date)
    ledger_days = ledger_days.as_of(run_date)
    ticket_filter = (F.col("project") == rules.project) & (
        in_day_range("created", report_day, rules.zone)
        | in_day_range("created", ledger_days, rules.zone)
        | in_day_range("resolved", ledger_days, rules.zone)
    )
    tickets = materialize(ingestor.tickets().filter(ticket_filter))
    metrics = ingestor.metrics()
    queues = ingestor.queues()
    run_concurrently(
        spark,
        [
            partial(
                reports.publish_days,
                warehouse,
                tickets,
                metrics,
                queues,
                report_day,
                rules,
            ),
            partial(
                reports.publish_ledger,
                warehouse,
                tickets,
                ledger_days,
                opening_backlog,
                rules,
            ),
        ],
    )

    manifest = warehouse.table("run_manifest")
    manifest.replace(
        _summarize_published_reports(warehouse, report_day),
        run_date=run_date.isoformat(),
    )
    return manifest.read()
