"""Publish the six reports.

Five of them are partitioned by ``report_day``. Files do not guarantee row order, so the ranked
reports include ``row_no``, each row's position within its day.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallydesk.config import DEFAULT_RULES, DayRange, ReportRules
from tallydesk.operators.backlog import backlog_ledger
from tallydesk.operators.contacts import contacts_by_queue, daily_figures
from tallydesk.operators.scorecards import agent_scorecard
from tallydesk.operators.spines import day_spine
from tallydesk.operators.tickets import (
    daily_cohorts,
    unresolved_by_channel,
    unresolved_details,
)
from tallydesk.operators.volume import channel_hours, matrix_order, pivot_day_parts
from tallydesk.session import run_concurrently
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Table, Warehouse

LEDGER = "backlog_ledger"
QUEUES = "contacts_by_queue"
SCORECARD = "agent_scorecard"
CHANNELS = "unresolved_by_channel"
VOLUME = "hourly_channel_volume"
DETAILS = "unresolved_details"

_DAY_COLUMN = "report_day"
DAY_PARTITION_COLUMNS = (_DAY_COLUMN,)


def get_report_table(warehouse: Warehouse, name: str) -> Table:
    """Return a report's table. Unresolved details are stored as CSV for use in a spreadsheet."""
    ranked_layout = {"partition_by": _DAY_COLUMN, "sort_by": ["row_no"]}
    layouts = {
        LEDGER: {"sort_by": ["day"]},
        QUEUES: ranked_layout,
        SCORECARD: ranked_layout,
        CHANNELS: ranked_layout,
        VOLUME: {"partition_by": _DAY_COLUMN, "sort_by": matrix_order()},
        DETAILS: {
            "partition_by": _DAY_COLUMN,
            "sort_by": ["created", "ticket_key"],
            "file_format": "csv",
        },
    }
    return warehouse.table(f"reports/{name}", **layouts[name])


def publish_report(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a report and return it as read back from storage."""
    table = get_report_table(warehouse, name)
    table.replace(df)
    return table.read()


def publish_days(
    warehouse: Warehouse,
    tickets: DataFrame,
    metrics: DataFrame,
    queues: DataFrame,
    days: DayRange,
    rules: ReportRules = DEFAULT_RULES,
) -> None:
    """Overwrite only the partitions for ``days`` in the five daily reports.

    The rows for those days are extracted once per input, and the reports are written concurrently.
    """
    spark = warehouse.spark
    inputs = daily_cohorts(tickets, rules, days), daily_figures(
        metrics, queues, rules.zone, days
    )
    cohorts, daily_metrics = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )
    hourly_volume = channel_hours(
        cohorts, daily_metrics, day_spine(spark, days, _DAY_COLUMN), rules
    )
    builders = {
        QUEUES: partial(
            contacts_by_queue,
            daily_metrics,
            DAY_PARTITION_COLUMNS,
            rules.excluded_queues,
        ),
        SCORECARD: partial(agent_scorecard, cohorts, DAY_PARTITION_COLUMNS, rules),
        CHANNELS: partial(unresolved_by_channel, cohorts, DAY_PARTITION_COLUMNS),
        VOLUME: partial(pivot_day_parts, hourly_volume),
        DETAILS: partial(unresolved_details, cohorts, DAY_PARTITION_COLUMNS),
    }

    def publish(name: str) -> None:
        get_report_table(warehouse, name).replace_partitions(builders[name](), days)

    run_concurrently(spark, [partial(publish, name) for name in builders])


def publish_ledger(
    warehouse: Warehouse,
    tickets: DataFrame,
    days: DayRange,
    opening: int,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Fully refresh the backlog ledger, since old tickets continue to be resolved."""
    return publish_report(
        warehouse, LEDGER, backlog_ledger(tickets, days, opening, rules)
    )
