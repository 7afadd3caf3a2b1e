"""Transformations for phone contacts and the contact centre's hourly metrics.

Dimension joins have no broadcast hint: Spark broadcasts a dimension while its measured size is
under the threshold, and falls back to a shuffle join with skew handling above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import EXCLUDED_QUEUES, ONE_HOUR, TIMEZONE, DayRange
from tallydesk.functions.clock import (
    SECONDS_PER_HOUR,
    in_day_range,
    floor_time,
    local_day,
    local_hour,
)
from tallydesk.functions.measures import percent, all_not_null, truncated_sum
from tallydesk.operators.picking import row_number


def is_excluded(names: Sequence[str] = EXCLUDED_QUEUES) -> Column:
    """Return whether ``queue_name`` exactly matches one of ``names``; false if it is null."""
    return all_not_null("queue_name") & F.col("queue_name").isin(*names)


def exclude_queues(df: DataFrame, names: Sequence[str] = EXCLUDED_QUEUES) -> DataFrame:
    """Drop rows whose ``queue_name`` is in ``names``."""
    return df.filter(~is_excluded(names))


def filter_by_queues(contacts: DataFrame, queues: DataFrame) -> DataFrame:
    """Keep contacts whose ``queue_id`` is in ``queues``."""
    return contacts.join(queues, "queue_id", "left_semi")


def count_contacts(
    contacts: DataFrame, *by: Column | str, name: str = "contacts"
) -> DataFrame:
    """Count distinct contacts per group, ignoring rows with a null ``queued_at``.

    Spark partitions a distinct count by group and id, so a busy queue does not cause skew.
    """
    queued = contacts.filter(all_not_null("queued_at"))
    return queued.groupBy(*by).agg(F.count_distinct("contact_id").alias(name))


def hourly_contacts(contacts: DataFrame) -> DataFrame:
    """Count queued contacts per UTC hour, queue and agent, with hour bounds in epoch seconds."""
    hour = floor_time("queued_at", ONE_HOUR).alias("hour_start")
    start = F.unix_seconds("hour_start")
    return count_contacts(
        contacts, hour, "queue_id", "agent_id", name="contacts_queued"
    ).select(
        "hour_start",
        "queue_id",
        "agent_id",
        start.alias("start_unix"),
        (start + SECONDS_PER_HOUR).alias("end_unix"),
        "contacts_queued",
    )


def with_queue_name(metrics: DataFrame, queues: DataFrame) -> DataFrame:
    """Add ``queue_name``, which is null for a queue that is missing, unknown or unnamed."""
    joined = metrics.join(queues.select("queue_id", "queue_name"), "queue_id", "left")
    return joined.select(*metrics.columns, "queue_name")


def enrich_contacts(
    metrics: DataFrame, agents: DataFrame, queues: DataFrame
) -> DataFrame:
    """Left-join the agent's ``username`` and the ``queue_name`` onto the hourly metrics."""
    with_agent = metrics.join(agents, "agent_id", "left").select(
        "hour_start", "queue_id", "agent_id", "contacts_queued", "username"
    )
    return with_queue_name(with_agent, queues)


def daily_figures(
    metrics: DataFrame,
    queues: DataFrame,
    zone: str = TIMEZONE,
    days: DayRange | None = None,
) -> DataFrame:
    """Add ``queue_name`` and ``report_day`` to hourly metrics, optionally filtered to ``days``."""
    if days is not None:
        metrics = metrics.filter(in_day_range("hour_start", days, zone))
    return with_queue_name(metrics, queues).withColumn(
        "report_day", local_day("hour_start", zone)
    )


def _queue_totals(
    figures: DataFrame, by: Sequence[str], excluded: Sequence[str]
) -> DataFrame:
    return (
        exclude_queues(figures, excluded)
        .filter(all_not_null("queue_name"))
        .groupBy(*by, "queue_name")
        .agg(truncated_sum("contacts_queued").alias("contacts_queued"))
    )


def contacts_by_queue(
    figures: DataFrame,
    by: Sequence[str] = (),
    excluded: Sequence[str] = EXCLUDED_QUEUES,
) -> DataFrame:
    """Sum contacts per queue name, ranked by ``row_no`` (1 is the busiest).

    Queues that share a name are merged, and unknown or unnamed ones are dropped.
    """
    rank = row_number(by, F.desc("contacts_queued"), "queue_name")
    return _queue_totals(figures, by, excluded).withColumn("row_no", rank)


def week_over_week(
    figures: DataFrame, excluded: Sequence[str] = EXCLUDED_QUEUES
) -> DataFrame:
    """Compare each queue's daily contacts with the same weekday one week earlier."""
    window = Window.partitionBy("queue_name").orderBy(F.unix_date("report_day"))
    current = F.col("contacts_queued")
    previous = F.coalesce(F.max(current).over(window.rangeBetween(-7, -7)), F.lit(0))
    return (
        _queue_totals(figures, ["report_day"], excluded)
        .select("queue_name", "report_day", current, previous.alias("week_before"))
        .withColumn(
            "change_pct", percent(current - F.col("week_before"), F.col("week_before"))
        )
    )


def contacts_by_zone_hour(contacts: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Count contacts per local day and hour for each time zone in ``zones``.

    UTC offsets are multiples of 15 minutes, so contacts are pre-aggregated once into 15-minute
    buckets and only those buckets are converted to each time zone.
    """
    buckets = count_contacts(
        contacts, floor_time("queued_at", ONE_HOUR / 4).alias("quarter")
    )
    local_times = [
        F.struct(
            F.lit(zone).alias("zone_name"),
            local_day("quarter", zone).alias("local_day"),
            local_hour("quarter", zone).alias("local_hour"),
        )
        for zone in zones
    ]
    return (
        buckets.select(F.inline(F.array(*local_times)), "contacts")
        .groupBy("zone_name", "local_day", "local_hour")
        .agg(F.sum("contacts").alias("contacts"))
    )
