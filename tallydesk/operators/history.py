"""Historical state and metrics derived from the ticket change feed.

Each feed row is a full snapshot of a ticket. Rows can be late, duplicated or out of order, so
versions are ordered only by ``updated`` and then ``update_id``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import (
    DEFAULT_RULES,
    WAITING_STATUS,
    TIMEZONE,
    DayRange,
    ReportRules,
)
from tallydesk.functions.clock import (
    MICROS_PER_HOUR,
    elapsed_micros,
    local_day,
    local_week,
    mean_hours,
    to_micros,
)
from tallydesk.functions.measures import is_resolved, all_not_null
from tallydesk.operators.backlog import open_at_day_end
from tallydesk.operators.graphs import page_rank
from tallydesk.operators.ordered import Ordering, Step, apply_with_skew_handling
from tallydesk.operators.picking import latest_per_key
from tallydesk.sources.scratch import materialize

VERSION_ORDER = ("updated", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, treating a null ``updated`` as oldest."""
    return latest_per_key(updates, ["ticket_key"], VERSION_ORDER)


def _apply_over_versions(
    updates: DataFrame, transform: Step, *columns: Column | str
) -> DataFrame:
    """Apply ``transform`` to ``columns`` of each ticket's deduplicated, timestamped versions."""
    versions = updates.filter(all_not_null("updated")).select(
        "ticket_key", *VERSION_ORDER, *columns
    )
    return apply_with_skew_handling(
        versions, Ordering(["ticket_key"], VERSION_ORDER), transform
    )


def _is_state_change() -> Column:
    return ~F.col("state").eqNullSafe(F.col("previous_state"))


def _state_runs(versions: DataFrame, ordering: Ordering) -> DataFrame:
    """Keep the first version of each run of equal ``state``, with the next state and its start."""
    with_previous = ordering.neighbours(versions, before={"previous_state": "state"})
    return ordering.neighbours(
        with_previous.filter(_is_state_change()),
        after={"next_state": "state", "left_at": "updated"},
    )


def _mean_hours_in_state() -> Column:
    return mean_hours(elapsed_micros("updated", "left_at"))


def _build_periods(versions: DataFrame, ordering: Ordering) -> DataFrame:
    with_neighbours = ordering.neighbours(
        versions, before={"previous_state": "state"}, after={"next_updated": "updated"}
    )
    has_ended = F.count("next_updated") == F.count("*")
    return (
        ordering.running(
            with_neighbours, F.sum, period_no=_is_state_change().cast("long")
        )
        .groupBy("ticket_key", "period_no", "state.status_snapshot", "state.assignee")
        .agg(
            F.min("updated").alias("valid_from"),
            F.when(has_ended, F.max("next_updated")).alias("valid_to"),
            F.count("*").alias("versions"),
        )
        .withColumn("period_no", F.col("period_no").cast("int"))
    )


def validity_periods(updates: DataFrame) -> DataFrame:
    """Build gapless SCD Type 2 periods of status and assignee; ``valid_to`` is null if current."""
    state = F.struct("status_snapshot", "assignee").alias("state")
    return _apply_over_versions(updates, _build_periods, state)


def _status_runs(updates: DataFrame) -> DataFrame:
    return _apply_over_versions(
        updates, _state_runs, F.struct("status_snapshot").alias("state")
    )


def daily_status_counts(
    updates: DataFrame, days: DayRange, zone: str = TIMEZONE
) -> DataFrame:
    """Count the tickets in each status at the end of each day."""
    status_periods = _status_runs(updates).select(
        "state.status_snapshot",
        F.col("updated").alias("created"),
        F.col("left_at").alias("resolved"),
    )
    counts = open_at_day_end(status_periods, ["status_snapshot"], days, zone)
    return counts.withColumnRenamed("total", "n_tickets")


def status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the frequency of each status transition and the mean wait before it."""
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_status"))
    return (
        _status_runs(updates)
        .filter(all_not_null("left_at"))
        .groupBy(
            F.col("state.status_snapshot").alias("from_status"),
            F.col("next_state.status_snapshot").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("ticket_key").alias("n_tickets"),
            _mean_hours_in_state().alias("avg_wait_hours"),
        )
        .withColumn("move_share", F.col("moves") / total_outgoing)
    )


def reopen_rates(updates: DataFrame) -> DataFrame:
    """Compute the reopen rate and mean time to reopen for each assignee's resolutions."""
    state = F.struct(all_not_null("resolved").alias("is_resolved")).alias("state")
    return (
        _apply_over_versions(updates, _state_runs, state, "assignee")
        .filter("state.is_resolved")
        .groupBy("assignee")
        .agg(
            F.count("*").alias("resolutions"),
            F.count("left_at").alias("reopened"),
            (F.count("left_at") / F.count("*")).alias("reopen_share"),
            _mean_hours_in_state().alias("avg_hours_to_reopen"),
        )
    )


def _assignment_periods(versions: DataFrame, ordering: Ordering) -> DataFrame:
    periods = ordering.neighbours(versions, after={"until": "updated"})
    has_duration = ~F.col("until").eqNullSafe(F.col("updated"))
    assignments = periods.filter(
        all_not_null("assignee") & F.col("resolved").isNull() & has_duration
    )
    return assignments.select("assignee", "ticket_key", "updated", "until")


def _aggregate_peak_loads(changes: DataFrame, ordering: Ordering) -> DataFrame:
    return (
        ordering.running(changes, F.sum, load=F.col("change"))
        .groupBy("assignee")
        .agg(
            F.max("load").alias("peak_open"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        )
    )


def peak_loads(updates: DataFrame) -> DataFrame:
    """Return each assignee's peak number of concurrent open tickets and when it first occurred."""
    assignments = materialize(
        _apply_over_versions(updates, _assignment_periods, "assignee", "resolved")
    )
    changes = (
        assignments.unpivot(
            ["assignee", "ticket_key"], ["updated", "until"], "change", "at"
        )
        .filter(all_not_null("at"))
        .withColumn("change", F.when(F.col("change") == "updated", 1).otherwise(-1))
    )
    # At equal timestamps, apply decrements before increments.
    event_order = Ordering(["assignee"], ["at", "change", "ticket_key"])
    peaks = apply_with_skew_handling(changes, event_order, _aggregate_peak_loads)
    ticket_counts = assignments.groupBy("assignee").agg(
        F.count_distinct("ticket_key").alias("tickets_held")
    )
    return ticket_counts.join(peaks, "assignee")


def day_end_scorecards(
    updates: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each end-of-day scorecard with the latest state of its tickets."""
    report_day = local_day("created", rules.zone)
    version = F.struct(
        *VERSION_ORDER,
        report_day.alias("report_day"),
        "project",
        "assignee",
        is_resolved().alias("closed"),
    )
    updated_by_day_end = local_day("updated", rules.zone) <= report_day
    is_reassigned = ~F.col("now.assignee").eqNullSafe(F.col("then.assignee"))
    return (
        updates.filter(all_not_null("updated"))
        .groupBy("ticket_key")
        .agg(
            F.max(F.when(updated_by_day_end, version)).alias("then"),
            F.max(version).alias("now"),
        )
        .filter(
            (F.col("then.project") == rules.project) & all_not_null("then.assignee")
        )
        .groupBy("then.report_day", "then.assignee")
        .agg(
            F.count("*").alias("tickets_created"),
            F.count_if("then.closed").alias("closed_then"),
            F.count_if("now.closed").alias("closed_now"),
            F.count_if(is_reassigned).alias("reassigned"),
        )
    )


def assignment_waits(updates: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Summarize time to first assignment by creation week and channel."""
    first_version = F.min(F.struct(*VERSION_ORDER, "created", "channel"))
    assigned_at = F.min(F.when(all_not_null("assignee"), F.col("updated")))
    wait_micros = elapsed_micros("first.created", "assigned_at")
    return (
        updates.filter(all_not_null("updated", "created"))
        .groupBy("ticket_key")
        .agg(first_version.alias("first"), assigned_at.alias("assigned_at"))
        .groupBy(local_week("first.created", zone).alias("week_start"), "first.channel")
        .agg(
            F.count("*").alias("n_tickets"),
            F.count("assigned_at").alias("assigned"),
            F.count_if(wait_micros <= MICROS_PER_HOUR).alias("within_an_hour"),
            mean_hours(wait_micros).alias("avg_wait_hours"),
        )
    )


def _handoffs(versions: DataFrame, ordering: Ordering) -> DataFrame:
    with_previous = ordering.neighbours(versions, before={"source": "assignee"})
    handoffs = with_previous.filter(F.col("source") != F.col("assignee"))
    return handoffs.select("source", F.col("assignee").alias("target"))


def handoff_ranks(
    updates: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the handoffs between assignees, skipping unassigned versions."""
    handoffs = _apply_over_versions(
        updates.filter(all_not_null("assignee")), _handoffs, "assignee"
    )
    edges = handoffs.groupBy("source", "target").agg(F.count("*").alias("weight"))
    ranks = page_rank(edges, iterations, damping)
    return ranks.withColumnsRenamed(
        {"node": "assignee", "weight_in": "handed_in", "weight_out": "handed_out"}
    )


def service_clocks(updates: DataFrame, as_of: datetime, target: timedelta) -> DataFrame:
    """Compute each ticket's SLA clock at ``as_of``, with the time and assignee of any breach.

    The clock is ``stopped`` while a ticket has a resolution time or the closed status, ``paused``
    while waiting for the customer, and otherwise ``running``. Reopening does not reset it. A clock
    that stops exactly at ``target`` is not in breach.
    """
    state = F.col("state")
    duration = F.col("lasted")
    overrun = F.col("ran") - to_micros(target)

    def time_in_state(state_name: str) -> Column:
        return F.when(state == state_name, duration).otherwise(0)

    def aggregate_clocks(versions: DataFrame, ordering: Ordering) -> DataFrame:
        period_end = F.coalesce("next_updated", F.lit(as_of))
        with_next = ordering.neighbours(versions, after={"next_updated": "updated"})
        periods = with_next.withColumn("lasted", elapsed_micros("updated", period_end))
        is_breach_period = (overrun > 0) & (overrun <= time_in_state("running"))
        return (
            ordering.running(periods, F.sum, ran=time_in_state("running"))
            .groupBy("ticket_key")
            .agg(
                F.max(F.when(~all_not_null("next_updated"), state)).alias("state"),
                (F.sum(time_in_state("running")) / MICROS_PER_HOUR).alias(
                    "running_hours"
                ),
                (F.sum(time_in_state("paused")) / MICROS_PER_HOUR).alias(
                    "paused_hours"
                ),
                F.timestamp_micros(
                    F.max(F.when(is_breach_period, F.unix_micros(period_end) - overrun))
                ).alias("breached_at"),
                F.max(F.when(is_breach_period, F.col("assignee"))).alias(
                    "breached_with"
                ),
            )
        )

    clock_state = (
        F.when(all_not_null("resolved") | is_resolved(), "stopped")
        .when(F.col("status_snapshot") == WAITING_STATUS, "paused")
        .otherwise("running")
    )
    prior_updates = updates.filter(F.col("updated") < F.lit(as_of))
    return _apply_over_versions(
        prior_updates, aggregate_clocks, "assignee", clock_state.alias("state")
    )
