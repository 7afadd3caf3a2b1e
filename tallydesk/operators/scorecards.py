"""Assignee scorecards: ticket close rates and time to resolve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, TIMEZONE, ReportRules
from tallydesk.functions.clock import elapsed_micros, local_month, mean_hours
from tallydesk.functions.measures import (
    close_rate_band,
    close_rate_pct,
    is_resolved,
    pct_label,
    percent,
    all_not_null,
    two_places,
)
from tallydesk.operators.ordered import Ordering, running_sums
from tallydesk.operators.picking import top_n_per_key, with_group_size
from tallydesk.sources.scratch import materialize


def close_rates(
    tickets: DataFrame, by: Sequence[str] = (), rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ticket counts, mean TTR, close rate and band per assignee in one aggregation.

    Unassigned tickets are excluded. The mean covers closed tickets with a resolution time.
    """
    ttr_micros = F.when(is_resolved(), elapsed_micros("created", "resolved"))
    return (
        tickets.filter(all_not_null("assignee"))
        .groupBy(*by, "assignee")
        .agg(
            F.count("*").alias("tickets_created"),
            F.count_if(is_resolved()).alias("tickets_closed"),
            two_places(mean_hours(ttr_micros)).alias("avg_ttr_hours"),
        )
        .withColumn(
            "close_pct",
            close_rate_pct(F.col("tickets_closed"), F.col("tickets_created")),
        )
        .withColumn("close_pct_label", pct_label(F.col("close_pct")))
        .withColumn(
            "band",
            close_rate_band(F.col("close_pct"), rules.green_from, rules.amber_from),
        )
    )


def agent_scorecard(
    cohort: DataFrame, by: Sequence[str] = (), rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return a cohort's close rates, with ``row_no`` 1 for the highest rate.

    Unlike queues and channels, assignee cardinality grows with the data, so row numbering is
    distributed across tasks.
    """
    ordering = Ordering(by, [F.desc("close_pct"), "assignee"])
    rates = materialize(close_rates(cohort, by, rules))
    ranked = running_sums(rates, ordering, row_no=F.lit(1))
    return ranked.withColumn("row_no", F.col("row_no").cast("int"))


def monthly_scorecards(
    tickets: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Rank assignees by close rate per project and month. Ties share a ``close_rank``.

    Ranks are derived from the number of assignees per rate. Rates have two decimal places, so a
    window partition has at most 10,001 rows regardless of the number of assignees.
    """
    keys = ["project", "month_start"]
    with_month = tickets.filter(all_not_null("project", "created")).withColumn(
        "month_start", local_month("created", rules.zone)
    )
    rates = materialize(close_rates(with_month, keys, rules).drop("close_pct_label"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(F.desc("close_pct"))
    )
    ranks = (
        rates.groupBy(*keys, "close_pct")
        .count()
        .withColumn("close_rank", (cumulative_count - F.col("count") + 1).cast("int"))
    )
    return rates.join(ranks, [*keys, "close_pct"]).select(*rates.columns, "close_rank")


def weekly_close_rates(cohorts: DataFrame) -> DataFrame:
    """Compare each assignee's rolling 7-day close rate with all others', on days with tickets."""
    lookback_days = 6
    daily = close_rates(cohorts, ["report_day"])
    window = Window.partitionBy("assignee").orderBy(F.unix_date("report_day"))
    window = window.rangeBetween(-lookback_days, Window.currentRow)
    rolling = daily.select(
        "assignee",
        "report_day",
        F.sum("tickets_created").over(window).alias("created_7d"),
        F.sum("tickets_closed").over(window).alias("closed_7d"),
    )

    aggs = [F.sum(name).alias(name) for name in ("tickets_created", "tickets_closed")]
    window_end_days = F.sequence("report_day", F.date_add("report_day", lookback_days))
    overall_totals = (
        daily.groupBy("report_day")
        .agg(*aggs)
        .withColumn("report_day", F.explode(window_end_days))
        .groupBy("report_day")
        .agg(*aggs)
    )

    total = F.col("created_7d")
    closed = F.col("closed_7d")
    peers = percent(F.col("tickets_closed") - closed, F.col("tickets_created") - total)
    return rolling.join(overall_totals, "report_day").select(
        *rolling.columns,
        percent(closed, total).alias("close_pct_7d"),
        peers.alias("others_pct_7d"),
    )


def red_streaks(
    cohorts: DataFrame, rules: ReportRules = DEFAULT_RULES, min_days: int = 3
) -> DataFrame:
    """Find streaks of red-band days. A day without tickets neither breaks nor extends a streak."""
    is_red = F.col("band") == "red"
    window = Window.partitionBy("assignee").orderBy("report_day")
    return (
        close_rates(cohorts, ["report_day"], rules)
        .withColumn("streak", F.count_if(~is_red).over(window))
        .withColumn("is_last_day", F.lead("report_day").over(window).isNull())
        .filter(is_red)
        .groupBy("assignee", "streak")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
            F.count("*").alias("red_days"),
            F.sum("tickets_created").alias("n_tickets"),
            F.bool_or("is_last_day").alias("ongoing"),
        )
        .filter(F.col("red_days") >= min_days)
        .drop("streak")
    )


def quality_sample(
    tickets: DataFrame, zone: str = TIMEZONE, per_group: int = 3, seed: int = 0
) -> DataFrame:
    """Sample closed tickets uniformly, stratified by assignee and resolution month.

    Tickets are selected by a hash of their key, so the sample depends on the seed but not on
    row order or partitioning.
    """
    keys = ["assignee", "month_start"]
    candidates = tickets.filter(
        is_resolved() & all_not_null("assignee", "resolved")
    ).select(
        "assignee", local_month("resolved", zone).alias("month_start"), "ticket_key"
    )
    hash_order = [F.xxhash64(F.lit(seed), "ticket_key"), "ticket_key"]
    sampled = top_n_per_key(candidates, keys, hash_order, per_group, "draw_no").drop(
        "draw_no"
    )
    return with_group_size(sampled, candidates, keys, "candidates")
