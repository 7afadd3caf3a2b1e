"""Load-balance unassigned tickets across eligible assignees.

Tickets in the same *area* (project and component) are interchangeable. Allocations are therefore
computed on one row per area and candidate, and only mapped to individual tickets at the end.

Each area requests a water-filling allocation over its least loaded candidates. Areas share
candidates, so applying all requests at once would overshoot. In each iteration, requests are
therefore granted in order per assignee, as long as the receiver's load after a transfer does not
exceed the sender's load before it. This reduces the sum of squared loads. The algorithm has
converged when no area requests a change.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydesk.functions.measures import is_resolved, all_not_null
from tallydesk.operators.ordered import Ordering, running_sums
from tallydesk.sources.scratch import materialize

# Join tickets to assignees in buckets of this size, so a large area does not become a hot key.
_BUCKET_SIZE = 256


def _aggregate_preceding(
    value: Column | str, window: WindowSpec, aggregate=F.sum
) -> Column:
    return F.zeroifnull(
        aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _clamp(value: Column, upper_bound: Column) -> Column:
    return F.greatest(F.least(value, upper_bound), F.lit(0))


def _with_desired_changes(allocations: DataFrame, turn: int) -> DataFrame:
    """Add each assignee's ``load`` and the change in ``given`` that would balance the area."""
    area_window = Window.partitionBy("area")
    load = F.col("load")
    level = F.col("level")
    base_load = load - F.col("given")
    load_window = area_window.orderBy(base_load)
    fill_level = F.floor(
        (F.col("demand") + F.sum(base_load).over(load_window))
        / F.count("*").over(load_window)
    )
    # Remainder tickets keep their current assignee if possible, or else go to random candidates.
    remainder_window = area_window.orderBy(
        base_load > level, load <= level, F.xxhash64("area", "assignee", F.lit(turn))
    )
    gets_extra = F.row_number().over(remainder_window) <= F.col("demand") - F.sum(
        "filled"
    ).over(area_window)
    return (
        allocations.select("area", "assignee", "demand", "old", "given")
        .withColumn(
            "load", F.col("old") + F.sum("given").over(Window.partitionBy("assignee"))
        )
        .withColumn("poured", fill_level)
        .withColumn("level", F.min("poured").over(area_window))
        .withColumn("filled", F.greatest(level - base_load, F.lit(0)))
        .withColumn("wish", F.col("filled") + gets_extra.cast("int") - F.col("given"))
        .drop("poured", "level", "filled")
    )


def _apply_transfers(allocations: DataFrame, turn: int) -> DataFrame:
    """Apply the ticket transfers granted on both the sending and the receiving side."""
    area_window = Window.partitionBy("area")
    load = F.col("load")
    delta = F.col("wish")
    direction = F.signum(delta).cast("int")
    requested = F.abs(delta)
    granted = F.col("granted")
    min_sender_load = F.min(F.when(delta < 0, load + delta + 1)).over(area_window)
    max_receiver_load = F.max(F.when(delta > 0, load + delta)).over(area_window)
    midpoint = (min_sender_load + max_receiver_load) / 2
    capacity = F.when(delta > 0, F.floor(midpoint) - load).otherwise(
        load + 1 - F.ceil(midpoint)
    )

    # All assignees use the same area order, so at least the first area's request is fully granted.
    grant_window = Window.partitionBy("assignee", direction).orderBy(
        F.xxhash64("area", F.lit(turn)), "area"
    )
    used_capacity = F.least(
        _aggregate_preceding(requested, grant_window),
        _aggregate_preceding("room", grant_window, F.max),
    )
    matched = F.least(
        *(
            F.sum(F.when(direction == sign, granted)).over(area_window)
            for sign in (1, -1)
        )
    )
    priority_window = Window.partitionBy("area", direction).orderBy(
        direction * load, "assignee"
    )
    transferred = _clamp(
        granted, F.col("matched") - _aggregate_preceding(granted, priority_window)
    )
    return (
        allocations.withColumn("room", capacity)
        .withColumn("granted", _clamp(requested, F.col("room") - used_capacity))
        .withColumn("matched", matched)
        .withColumn("given", F.col("given") + direction * transferred)
    )


def balance_allocations(candidates: DataFrame) -> DataFrame:
    """Compute the allocation (``given``) per ``area`` and ``assignee``, and the resulting ``load``.

    Each row of ``candidates`` must have the area's ``demand`` and the assignee's ``old`` load.
    """
    initial_requests = _with_desired_changes(
        candidates.withColumn("given", F.lit(0).cast("long")), turn=0
    )
    allocations = initial_requests.withColumn("given", F.col("wish"))
    for turn in count(1):
        allocations = materialize(_with_desired_changes(allocations, turn))
        if allocations.filter(F.col("wish") != 0).isEmpty():
            return allocations.drop("wish")
        allocations = _apply_transfers(allocations, turn)


def _bucket_id(row_number: Column) -> Column:
    return F.floor(row_number / _BUCKET_SIZE)


def dispatch_plan(tickets: DataFrame) -> DataFrame:
    """Choose an assignee (``assigned_to``) for each open, unassigned ticket.

    A ticket is open if it has neither a resolution time nor the closed status. Its ``candidates``
    are the assignees who have closed a ticket in its area, using null-safe matching on project and
    component. Tickets without candidates stay unassigned. ``load_before`` and ``load_after`` count
    the assignee's open tickets. The chosen assignee's final load exceeds that of any other
    candidate for the ticket by at most one.
    """
    tickets = tickets.withColumn("area", F.struct("project", "component"))
    open_tickets = tickets.filter(~all_not_null("resolved") & ~is_resolved())
    unassigned = open_tickets.filter(~all_not_null("assignee")).select(
        "area", "ticket_key"
    )
    numbered_tickets = running_sums(
        unassigned, Ordering(["area"], ["ticket_key"]), number=F.lit(1)
    )
    closed_tickets = tickets.filter(is_resolved() & all_not_null("assignee"))
    candidates = closed_tickets.select("area", "assignee").distinct()
    loads = open_tickets.groupBy("assignee").agg(F.count("*").alias("old"))
    demands = unassigned.groupBy("area").agg(F.count("*").alias("demand"))
    allocations = balance_allocations(
        candidates.join(demands, "area").join(loads, "assignee", "left").fillna(0)
    )

    area_window = Window.partitionBy("area")
    range_start = F.col("first")
    range_end = range_start + F.col("given") - 1
    buckets = (
        allocations.withColumn("candidates", F.count("*").over(area_window))
        .withColumn(
            "first", _aggregate_preceding("given", area_window.orderBy("assignee")) + 1
        )
        .filter(F.col("given") > 0)
        .withColumn(
            "lot", F.explode(F.sequence(_bucket_id(range_start), _bucket_id(range_end)))
        )
        .withColumnRenamed("area", "lot_area")
    )
    row_number = F.col("number")
    join_conditions = [
        F.col("area") == F.col("lot_area"),
        _bucket_id(row_number) == F.col("lot"),
    ]
    return numbered_tickets.join(
        buckets, [*join_conditions, row_number.between(range_start, range_end)], "left"
    ).select(
        "ticket_key",
        F.zeroifnull("candidates").alias("candidates"),
        F.col("assignee").alias("assigned_to"),
        F.col("old").alias("load_before"),
        F.col("load").alias("load_after"),
    )
