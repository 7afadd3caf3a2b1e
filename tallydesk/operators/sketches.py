"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE
from tallydesk.functions.clock import local_day
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.customers import PROBLEM_KEY
from tallydesk.operators.tickets import filter_closed_with_ttr

# KLL with k = 1,600 has a rank error of about 0.2% and uses up to roughly 40 KB.
KLL_K = 1_600
# HyperLogLog with 2^14 registers has a standard error of 0.8% and uses at most 16 KB.
HLL_LG_K = 14
# A frequent-items sketch of this size has a count error of at most 0.04% of all items.
TRACKED_ITEMS = 10_000
# Partial sketches are first merged in this many groups, so no single task merges all of them.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    # Hash first because the sketch ignores empty strings, which are valid values here.
    return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_K)


def daily_ttr_summaries(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Build a KLL quantile sketch of time to resolve per creation day, project and component."""
    return (
        filter_closed_with_ttr(tickets)
        .groupBy(local_day("created", zone).alias("day"), "project", "component")
        .agg(
            F.count("*").alias("n_tickets"),
            F.kll_sketch_agg_double("ttr_hours", KLL_K).alias("sketch"),
        )
    )


def ttr_quantiles(
    sketches: DataFrame,
    by: Sequence[str] = ("project", "component"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles from ``daily_ttr_summaries`` for any grouping or subset of days."""
    merged = sketches.groupBy(*by).agg(
        F.sum("n_tickets").alias("n_tickets"),
        F.kll_merge_agg_double("sketch", KLL_K).alias("sketch"),
    )
    estimates = [
        F.struct(
            F.lit(pct).alias("pct"),
            "n_tickets",
            F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100)).alias(
                "ttr_hours"
            ),
        )
        for pct in percentiles
    ]
    return merged.select(*by, F.inline(F.array(*estimates)))


def daily_organization_summaries(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Build an HLL sketch of the distinct organizations opening tickets per day and channel."""
    return (
        tickets.filter(all_not_null("created", "organization"))
        .groupBy(local_day("created", zone).alias("day"), "channel")
        .agg(
            F.count("*").alias("n_tickets"),
            _distinct_sketch("organization").alias("sketch"),
        )
    )


def distinct_organizations(sketches: DataFrame) -> DataFrame:
    """Count tickets and estimate distinct organizations per channel by day, week and month.

    ``sketches`` is the output of ``daily_organization_summaries``.
    """
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "channel", "n_tickets", "sketch")
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("organizations"),
        )
    )


def active_agents(contacts: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Estimate daily and rolling 28-day distinct agents per queue, on days with contacts."""
    daily = (
        contacts.filter(all_not_null("queued_at", "agent_id"))
        .groupBy("queue_id", local_day("queued_at", zone).alias("day"))
        .agg(_distinct_sketch("agent_id").alias("sketch"))
    )
    window_28d = (
        Window.partitionBy("queue_id").orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    )
    return daily.select(
        "queue_id",
        "day",
        F.hll_sketch_estimate("sketch").alias("agents_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_28d)).alias(
            "agents_28d"
        ),
    )


def frequent_organization_components(
    tickets: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find organization-component pairs whose estimated ticket share is at least ``min_share``.

    Only sketches are shuffled, never the raw pairs. With the default threshold, every pair above
    0.2% is returned and none below 0.1% is.
    """
    max_items = F.lit(TRACKED_ITEMS)
    pair = F.to_json(F.struct(*PROBLEM_KEY))
    sketches = (
        tickets.filter(all_not_null(*PROBLEM_KEY))
        .select(
            pair.alias("pair"), (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("pair"), max_items).alias(
                "summary"
            ),
            F.count("*").alias("n_tickets"),
        )
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("summary"), max_items).alias(
            "summary"
        ),
        F.sum("n_tickets").alias("n_tickets"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("summary"), max_items
    )
    return (
        merged.select(F.inline(frequent_items).alias("pair", "estimate"), "n_tickets")
        .filter(F.col("estimate") >= min_share * F.col("n_tickets"))
        .withColumn("pair", F.from_json("pair", tickets.select(*PROBLEM_KEY).schema))
        .select("pair.*", "estimate", "n_tickets")
    )
