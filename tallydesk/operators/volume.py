"""Hourly volume by channel. This is the only module that combines tickets and phone contacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import (
    DEFAULT_RULES,
    ONE_HOUR,
    PHONE_CHANNEL,
    DayRange,
    ReportRules,
)
from tallydesk.functions.clock import in_day_range, elapsed_hours, local_hour
from tallydesk.functions.labels import DAY_PARTS, HOUR_LABELS, day_part, hour_label
from tallydesk.functions.measures import truncated_sum
from tallydesk.operators.contacts import count_contacts, exclude_queues
from tallydesk.operators.spines import single_row
from tallydesk.operators.tickets import daily_cohorts, filter_by_channels


def tickets_by_hour(
    cohort: DataFrame,
    group_cols: Sequence[str] = (),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Count tickets per written channel and local hour of creation."""
    return (
        filter_by_channels(cohort, rules.written_channels)
        .groupBy(
            *group_cols,
            "channel",
            local_hour("created", rules.zone).alias("local_hour"),
        )
        .agg(F.count("*").alias("volume"))
    )


def phone_by_hour(
    metrics: DataFrame,
    group_cols: Sequence[str] = (),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum queued contacts per local hour, truncated to integers.

    Excluded queues are filtered out. Unknown and unnamed queues are included.
    """
    return (
        exclude_queues(metrics, rules.excluded_queues)
        .groupBy(*group_cols, local_hour("hour_start", rules.zone).alias("local_hour"))
        .agg(truncated_sum("contacts_queued").alias("volume"))
    )


def channel_hours(
    cohort: DataFrame,
    metrics: DataFrame,
    groups: DataFrame | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ticket and phone ``volume`` by ``channel`` and ``local_hour``, in long format.

    The columns of ``groups``, such as a date spine, are extra grouping keys. The phone channel
    comes only from ``metrics`` and is present in every group, even one with no contacts.
    """
    groups = single_row(cohort.sparkSession) if groups is None else groups
    group_cols = groups.columns
    zero_rows = groups.withColumns({"local_hour": F.lit(0), "volume": F.lit(0)})
    phone_volume = phone_by_hour(metrics, group_cols, rules).unionByName(zero_rows)
    return tickets_by_hour(cohort, group_cols, rules).unionByName(
        phone_volume.withColumn("channel", F.lit(PHONE_CHANNEL))
    )


def matrix_order() -> list[Column]:
    """Return the sort keys for pivoted rows: written channels alphabetically, then phone."""
    return [F.col("channel") == PHONE_CHANNEL, F.col("channel")]


def _pivot_volume(hours: DataFrame, bucket: Column, labels: Sequence[str]) -> DataFrame:
    group_cols = [
        name
        for name in hours.columns
        if name not in ("channel", "local_hour", "volume")
    ]
    return (
        hours.withColumn("bucket", bucket)
        .groupBy(*group_cols, "channel")
        .pivot("bucket", list(labels))
        .sum("volume")
        .fillna(0, list(labels))
        .orderBy(*group_cols, *matrix_order())
    )


def pivot_hours(hours: DataFrame) -> DataFrame:
    """Pivot ``channel_hours`` output into 24 hourly columns, filling missing hours with 0."""
    return _pivot_volume(hours, hour_label(F.col("local_hour")), HOUR_LABELS)


def pivot_day_parts(hours: DataFrame) -> DataFrame:
    """Pivot ``channel_hours`` output by day part, bucketing the early and the late hours."""
    return _pivot_volume(hours, day_part(F.col("local_hour")), DAY_PARTS)


def phone_ticket_correlation(
    contacts: DataFrame,
    tickets: DataFrame,
    days: DayRange,
    rules: ReportRules = DEFAULT_RULES,
    max_lag_hours: int = 6,
) -> DataFrame:
    """Correlate hourly phone contacts with each channel's ticket count ``lag_hours`` later.

    Hours with no volume count as 0. The Pearson correlation is null if either series is constant.
    """
    start, end = days.bounds(rules.zone)
    n_hours = (end - start) // ONE_HOUR

    def hour_index(timestamp_col: str) -> Column:
        return F.floor(elapsed_hours(F.lit(start), timestamp_col))

    queued = contacts.filter(in_day_range("queued_at", days, rules.zone))
    phone_counts = count_contacts(
        queued, hour_index("queued_at").alias("hour"), name="phone"
    )
    ticket_counts = (
        filter_by_channels(daily_cohorts(tickets, rules, days), rules.written_channels)
        .groupBy("channel", hour_index("created").alias("later_hour"))
        .agg(F.count("*").alias("written"))
    )
    lags = F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours))
    stddev_product = F.stddev_pop("phone") * F.stddev_pop("written")
    return (
        contacts.sparkSession.range(n_hours, numPartitions=1)
        .toDF("hour")
        .join(phone_counts, "hour", "left")
        .withColumn("channel", F.explode(F.lit(list(rules.written_channels))))
        .withColumn("lag_hours", F.explode(lags))
        .withColumn("later_hour", F.col("hour") + F.col("lag_hours"))
        .filter(F.col("later_hour").between(0, n_hours - 1))
        .join(ticket_counts, ["channel", "later_hour"], "left")
        .fillna(0, ["phone", "written"])
        .groupBy("channel", "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.try_divide(F.covar_pop("phone", "written"), stddev_product).alias(
                "correlation"
            ),
        )
    )
