"""Ticket volume and recurring issue analysis by customer organization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.clock import to_micros, add_duration
from tallydesk.functions.measures import is_resolved, all_not_null
from tallydesk.operators.graphs import find_roots
from tallydesk.operators.ordered import (
    Ordering,
    apply_in_slices,
    apply_with_skew_handling,
)
from tallydesk.operators.spans import bucket_spans, merge_spans

# Tickets with the same organization and component are assumed to be about the same problem.
PROBLEM_KEY = ("organization", "component")


def _running_shares(volumes: DataFrame, ordering: Ordering) -> DataFrame:
    ticket_count = F.col("n_tickets")
    running_total = F.col("so_far")
    total = F.col("total")
    return (
        ordering.running(volumes, F.sum, row_no=F.lit(1), so_far=ticket_count)
        .withColumn("total", volumes.agg(F.sum(ticket_count)).scalar())
        .withColumn("running_share", running_total / total)
        .withColumn("in_top_80", (running_total - ticket_count) * 100 < total * 80)
        .drop("so_far", "total")
    )


def organization_pareto(tickets: DataFrame) -> DataFrame:
    """Rank organizations by ticket volume, adding their cumulative share and a top-80% flag."""
    volumes = (
        tickets.filter(all_not_null("organization"))
        .groupBy("organization")
        .agg(
            F.count("*").alias("n_tickets"),
            F.count_if(~is_resolved()).alias("unresolved"),
        )
    )
    return apply_in_slices(
        volumes, Ordering([], [F.desc("n_tickets"), "organization"]), _running_shares
    )


def ticket_bursts(
    tickets: DataFrame, gap: timedelta = timedelta(minutes=30), min_tickets: int = 3
) -> DataFrame:
    """Sessionize each problem's tickets into bursts with at most ``gap`` between arrivals."""
    spans = bucket_spans(
        tickets.filter(all_not_null(*PROBLEM_KEY, "created")),
        [*PROBLEM_KEY, "channel"],
        "created",
        gap,
        F.min(F.struct("created", "ticket_key")).alias("earliest"),
        F.count("*").alias("n_tickets"),
    )
    bursts = merge_spans(
        spans,
        PROBLEM_KEY,
        gap,
        F.min("earliest")["ticket_key"].alias("first_ticket"),
        F.sum("n_tickets").alias("n_tickets"),
        F.count_distinct("channel").alias("channels"),
    )
    return bursts.filter(F.col("n_tickets") >= min_tickets).withColumnsRenamed(
        {"span_start": "first_created", "span_end": "last_created"}
    )


def _match_predecessor_events(events: DataFrame, ordering: Ordering) -> DataFrame:
    candidate = F.struct(
        (-F.unix_micros("resolved")).alias("minus_resolved"), "ticket_key"
    )
    return ordering.running(
        events, F.min, best=F.when(~F.col("asks"), candidate)
    ).filter("asks")


def _link_predecessors(tickets: DataFrame, within: timedelta) -> DataFrame:
    """Link each ticket to its problem's most recently resolved older ticket as of its creation.

    This as-of join uses a single running minimum to avoid generating ticket pairs. Each ticket
    emits a lookup event at creation, and a candidate event once it is resolved. The candidate
    event is always strictly after creation, so only older tickets can match.
    """
    eligible_at = F.greatest(
        "resolved", add_duration("created", timedelta(microseconds=1))
    )
    event_structs = F.array(
        F.struct(F.col("created").alias("at"), F.lit(True).alias("asks")),
        F.struct(
            F.when(all_not_null("resolved"), eligible_at).alias("at"),
            F.lit(False).alias("asks"),
        ),
    )
    events = tickets.select(
        *PROBLEM_KEY, "ticket_key", "resolved", F.inline(event_structs)
    )
    event_order = Ordering(PROBLEM_KEY, ["at", "asks", "ticket_key"])
    return (
        apply_with_skew_handling(
            events.filter(all_not_null("at")), event_order, _match_predecessor_events
        )
        .filter(F.unix_micros("at") + F.col("best.minus_resolved") <= to_micros(within))
        .select(
            F.col("ticket_key").alias("node"), F.col("best.ticket_key").alias("parent")
        )
    )


def repeat_chains(
    tickets: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Trace repeat tickets to their root; ``within`` limits the resolution-to-repeat interval."""
    valid_tickets = tickets.filter(all_not_null(*PROBLEM_KEY, "created"))
    chains = find_roots(_link_predecessors(valid_tickets, within))
    return valid_tickets.join(
        chains, F.col("ticket_key") == F.col("node"), "left"
    ).select(
        "ticket_key",
        F.col("parent").alias("previous_key"),
        F.coalesce("root", "ticket_key").alias("root_key"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
