"""Reconcile the call centre's reported hourly metrics against its raw contacts.

The sources are combined with a union and a sum rather than a join, so null ids match each other
and high-volume queues are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import ONE_HOUR, TIMEZONE
from tallydesk.functions.clock import floor_time, local_day
from tallydesk.functions.measures import finite_or_zero
from tallydesk.operators.contacts import count_contacts, with_queue_name
from tallydesk.sources.schemas import METRIC_KEY

VERDICTS = ONLY_COUNTED, ONLY_REPORTED, AGREEING, DIFFERING = (
    "only_counted",
    "only_reported",
    "agreeing",
    "differing",
)
TOLERANCE = 1e-6


def _absolute_difference() -> Column:
    return F.abs(F.col("counted") - F.col("reported"))


def compare_cells(
    contacts: DataFrame, metrics: DataFrame, zone: str = TIMEZONE
) -> DataFrame:
    """Return ``counted``, ``reported`` and a ``verdict`` per UTC hour, queue and agent.

    Contacts are deduplicated, while duplicate metric rows are summed, as they are in the reports.
    Keys from either source are included, and a missing side defaults to 0.
    """
    id_cols = METRIC_KEY[1:]
    queued_hour = floor_time("queued_at", ONE_HOUR).alias("hour_start")
    counted = count_contacts(contacts, queued_hour, *id_cols, name="counted")
    reported = metrics.select(
        floor_time("hour_start", ONE_HOUR).alias("hour_start"),
        *id_cols,
        finite_or_zero("contacts_queued").alias("reported"),
    )
    value_cols = ("counted", "reported")
    verdict = (
        F.when(F.col("reported").isNull(), ONLY_COUNTED)
        .when(F.col("counted").isNull(), ONLY_REPORTED)
        .when(_absolute_difference() <= TOLERANCE, AGREEING)
        .otherwise(DIFFERING)
    )
    return (
        counted.unionByName(reported, allowMissingColumns=True)
        .groupBy(*METRIC_KEY)
        .agg(*(F.sum(column).alias(column) for column in value_cols))
        .select(
            local_day("hour_start", zone).alias("report_day"),
            *METRIC_KEY,
            *(F.zeroifnull(column).alias(column) for column in value_cols),
            verdict.alias("verdict"),
        )
    )


def daily_agreement(hourly: DataFrame, queues: DataFrame) -> DataFrame:
    """Aggregate both totals, absolute differences (``gap``) and verdict counts by day and queue."""
    aggs = {
        "counted": F.sum("counted"),
        "reported": F.sum("reported"),
        "gap": F.sum(_absolute_difference()),
    } | {verdict: F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS}
    daily = hourly.groupBy("report_day", "queue_id").agg(
        *(x.alias(n) for n, x in aggs.items())
    )
    return with_queue_name(daily, queues).select(
        "report_day", "queue_id", "queue_name", *aggs
    )
