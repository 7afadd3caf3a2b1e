"""Time-to-resolve (TTR) and transfer lag metrics for tickets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE
from tallydesk.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    elapsed_hours,
    elapsed_micros,
    local_day,
    local_month,
    mean_hours,
    business_hours_micros,
)
from tallydesk.functions.labels import BUSINESS_HOURS
from tallydesk.functions.measures import all_not_null
from tallydesk.functions.parsing import parse_written_date
from tallydesk.operators.percentiles import exact_percentiles
from tallydesk.operators.tickets import filter_closed_with_ttr, usable_resolutions
from tallydesk.sources.scratch import materialize

TTR_PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100}

# Broadcast up to this many ticket kinds; above that, fall back to a shuffle join.
MAX_BROADCAST_KINDS = 100_000


def ttr_percentiles(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum TTR by creation month and channel."""
    keys = ["month_start", "channel"]
    durations = filter_closed_with_ttr(tickets).select(
        local_month("created", zone).alias("month_start"),
        "channel",
        elapsed_micros("created", "resolved").alias("micros"),
    )
    percentiles = exact_percentiles(
        durations, keys, "micros", TTR_PERCENTILES, bucket_width=60 * MICROS_PER_SECOND
    )
    hour_cols = (
        (F.col(name) / MICROS_PER_HOUR).alias(name) for name in TTR_PERCENTILES
    )
    return percentiles.select(*keys, F.col("size").alias("n_tickets"), *hour_cols)


def office_hours_ttr(
    tickets: DataFrame, zone: str = TIMEZONE, hours: range = BUSINESS_HOURS
) -> DataFrame:
    """Compute mean TTR in elapsed hours and business hours by creation month and channel."""
    business_micros = F.col("office_micros")
    return (
        usable_resolutions(tickets)
        .withColumn(
            "office_micros", business_hours_micros("created", "resolved", zone, hours)
        )
        .groupBy(local_month("created", zone).alias("month_start"), "channel")
        .agg(
            F.count("*").alias("n_tickets"),
            mean_hours(elapsed_micros("created", "resolved")).alias("avg_hours"),
            mean_hours(business_micros).alias("avg_office_hours"),
            F.count_if(business_micros <= len(hours) * MICROS_PER_HOUR).alias(
                "within_office_day"
            ),
        )
    )


def survival_curves(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the Kaplan-Meier share of tickets still open by channel and age in whole hours.

    Tickets open at ``as_of`` are right-censored: they count as at risk up to their current age.
    """
    cutoff = F.lit(as_of)
    has_valid_times = F.col("resolved").isNull() | (
        F.col("resolved") >= F.col("created")
    )
    age = F.floor(elapsed_hours("created", F.least("resolved", cutoff)))
    window = Window.partitionBy("channel")
    survival_rate = (F.col("at_risk") - F.col("ended")) / F.col("at_risk")
    return (
        tickets.filter((F.col("created") < cutoff) & has_valid_times)
        .groupBy("channel", age.alias("age_hours"))
        .agg(
            F.count("*").alias("lasted"),
            F.count_if(F.col("resolved") < cutoff).alias("ended"),
        )
        .withColumn(
            "at_risk", F.sum("lasted").over(window.orderBy(F.desc("age_hours")))
        )
        .filter(F.col("ended") > 0)
        .withColumn(
            "still_open", F.product(survival_rate).over(window.orderBy("age_hours"))
        )
        .select("channel", "age_hours", "at_risk", "ended", "still_open")
    )


def transfer_lags(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Compute the count and mean lag in days of transfers out of tier 1 support, per component."""
    lag = F.col("lag_days")
    is_unparseable = all_not_null("t1_transfer_date") & F.col("transfer_day").isNull()
    return (
        tickets.withColumn(
            "transfer_day", parse_written_date(F.col("t1_transfer_date"))
        )
        .withColumn("lag_days", F.datediff("transfer_day", local_day("created", zone)))
        .groupBy("component")
        .agg(
            F.count("*").alias("n_tickets"),
            F.count("transfer_day").alias("transferred"),
            F.count_if(is_unparseable).alias("unreadable"),
            F.count_if(lag < 0).alias("backdated"),
            F.avg(F.when(lag >= 0, lag)).alias("avg_lag_days"),
        )
    )


def case_mix_factors(tickets: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each assignee's relative TTR before and after case-mix adjustment.

    ``ln(1 + hours)`` is decomposed into a ticket kind (channel and component) effect and an
    assignee effect by backfitting: each is fitted in turn to the other's residuals. The fit needs
    only a count and a sum per assignee and kind, so the tickets are scanned once and an
    assignee's window partition has one row per kind.
    """
    stats = materialize(
        usable_resolutions(tickets)
        .filter(all_not_null("assignee"))
        .groupBy("assignee", "channel", "component")
        .agg(F.count("*").alias("n"), F.sum(F.log1p("ttr_hours")).alias("y"))
        .select(
            "assignee",
            F.to_json(F.array("channel", "component")).alias("kind"),
            "n",
            "y",
        )
    )
    n_kinds, global_mean = stats.agg(
        F.count_distinct("kind"), F.sum("y") / F.sum("n")
    ).first()

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(F.col("y") - F.col("n") * F.col(effect_col))

    stats = stats.repartition("assignee")
    window = Window.partitionBy("assignee")
    assignee_effect = sum_residuals("kind_effect").over(window) / F.sum("n").over(
        window
    )
    fit = stats.withColumn("effect", F.lit(0.0))
    for _ in range(iterations):
        kinds = fit.groupBy("kind").agg(
            (sum_residuals("effect") / F.sum("n")).alias("kind_effect")
        )
        if n_kinds <= MAX_BROADCAST_KINDS:
            kinds = F.broadcast(kinds)
        fit = stats.join(kinds, "kind").withColumn("effect", assignee_effect)

    return fit.groupBy("assignee").agg(
        F.sum("n").alias("n_tickets"),
        F.exp(F.sum("y") / F.sum("n") - F.lit(global_mean)).alias("raw_factor"),
        F.exp(F.max("effect")).alias("adjusted_factor"),
    )
