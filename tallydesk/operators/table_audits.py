"""Data quality audits for stored records that reports would drop, miscount or receive late."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import (
    DEFAULT_RULES,
    KNOWN_CHANNELS,
    RESOLVED_STATUS,
    TIMEZONE,
    ReportRules,
)
from tallydesk.functions.clock import (
    MICROS_PER_SECOND,
    elapsed_micros,
    is_later,
    local_day,
)
from tallydesk.functions.measures import finite_or_zero, is_resolved, all_not_null
from tallydesk.operators.contacts import is_excluded
from tallydesk.operators.history import get_latest_versions
from tallydesk.operators.percentiles import reaches_percentile


def _quality_checks() -> dict[str, Column]:
    status = F.col("status_snapshot")
    resolved = F.col("resolved")
    normalized_status = F.translate(
        F.trim(status), string.ascii_uppercase, string.ascii_lowercase
    )
    return {
        "no_created": ~all_not_null("created"),
        "no_project": ~all_not_null("project"),
        "no_channel": ~all_not_null("channel"),
        "no_assignee": ~all_not_null("assignee"),
        "no_status": status.isNull(),
        "other_channel": ~F.col("channel").isin(*KNOWN_CHANNELS),
        "negative_ttr": resolved < F.col("created"),
        "status_without_time": is_resolved() & resolved.isNull(),
        "time_without_status": ~is_resolved() & resolved.isNotNull(),
        "status_spelling": ~is_resolved()
        & (normalized_status == RESOLVED_STATUS.lower()),
    }


def audit_tickets(tickets: DataFrame) -> DataFrame:
    """Return one row per ticket and failed quality check, in a single scan without a shuffle."""
    findings = F.array(
        *(F.when(cond, name) for name, cond in _quality_checks().items())
    )
    exploded = tickets.select(
        "ticket_key", F.explode(findings).alias("finding"), "project"
    )
    return exploded.filter(all_not_null("finding"))


def find_outdated_tickets(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Find tickets with a newer version in the change feed than in the stored table.

    ``finding`` is ``not_stored``, ``closed_since``, ``reopened_since`` or ``changed_since``.
    """
    stored = tickets.select(
        "ticket_key",
        F.col("updated").alias("stored_updated"),
        is_resolved().alias("was_closed"),
    )
    was_closed = F.col("was_closed")
    finding = (
        F.when(was_closed.isNull(), "not_stored")
        .when(was_closed == is_resolved(), "changed_since")
        .when(was_closed, "reopened_since")
        .otherwise("closed_since")
    )
    return (
        get_latest_versions(updates)
        .join(stored, "ticket_key", "left")
        .filter(
            was_closed.isNull() | is_later(F.col("updated"), F.col("stored_updated"))
        )
        .select("ticket_key", finding.alias("finding"), "stored_updated", "updated")
    )


def find_unknown_ids(
    metrics: DataFrame, queues: DataFrame, agents: DataFrame
) -> DataFrame:
    """Find queue and agent ids in the phone metrics that are missing from their dimension table."""
    join_keys = ["dimension", "missing_id"]
    known_ids = queues.select(F.lit("queue"), "queue_id").union(
        agents.select(F.lit("agent"), "agent_id")
    )
    return (
        metrics.withColumnsRenamed({"queue_id": "queue", "agent_id": "agent"})
        .unpivot(["hour_start", "contacts_queued"], ["queue", "agent"], *join_keys)
        .filter(all_not_null("missing_id"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("metric_rows"),
            F.sum(finite_or_zero("contacts_queued")).alias("contacts_queued"),
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
        )
        .join(known_ids.toDF(*join_keys), join_keys, "left_anti")
    )


def reconcile_totals(
    cohorts: DataFrame, metrics: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Count the tickets and contacts per day that one report includes and another excludes."""
    in_matrix = all_not_null("channel") & F.col("channel").isin(*rules.written_channels)
    ticket_totals = cohorts.groupBy("report_day").agg(
        F.count("*").alias("cohort"),
        F.count_if(~all_not_null("assignee")).alias("unassigned"),
        F.count_if(~is_resolved()).alias("unresolved"),
        F.count_if(~is_resolved() & ~all_not_null("channel")).alias(
            "unresolved_no_channel"
        ),
        F.count_if(~in_matrix).alias("outside_matrix"),
    )

    excluded = is_excluded(rules.excluded_queues)
    volume = finite_or_zero("contacts_queued")
    phone_totals = metrics.groupBy("report_day").agg(
        F.sum(F.when(excluded, volume)).alias("phone_excluded"),
        F.sum(F.when(~all_not_null("queue_name"), volume)).alias("phone_unnamed"),
        F.sum(F.when(all_not_null("queue_name") & ~excluded, volume)).alias(
            "phone_named"
        ),
    )
    return ticket_totals.join(phone_totals, "report_day", "full").fillna(0)


def delivery_lateness(contacts: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Compute queue-to-export latency in seconds and duplicate delivery counts per day.

    Exact percentiles are computed from a histogram of whole seconds, whose size depends on the
    range of the delays and not on the number of contacts.
    """
    queued_day = local_day("queued_at", zone)
    delay = F.floor(elapsed_micros("queued_at", "exported_at") / MICROS_PER_SECOND)
    overnight = local_day("exported_at", zone) > queued_day
    histogram = (
        contacts.filter(all_not_null("queued_at"))
        .groupBy(
            queued_day.alias("queued_day"),
            delay.alias("delay"),
            overnight.alias("overnight"),
        )
        .agg(
            F.count_distinct("contact_id").alias("contacts"),
            F.count("*").alias("deliveries"),
        )
    )

    def get_delay_percentile(pct: int) -> Column:
        reaches_rank = reaches_percentile(F.col("position"), F.col("size"), pct)
        return F.min(F.when(reaches_rank, F.col("delay")))

    day_window = Window.partitionBy("queued_day")
    return (
        histogram.withColumn(
            "position", F.sum("contacts").over(day_window.orderBy("delay"))
        )
        .withColumn("size", F.sum("contacts").over(day_window))
        .groupBy("queued_day")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum(F.col("deliveries") - F.col("contacts")).alias("repeats"),
            get_delay_percentile(50).alias("p50_delay"),
            get_delay_percentile(99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
            F.sum(F.col("contacts") * F.col("overnight").cast("int")).alias(
                "after_midnight"
            ),
        )
    )
