"""Call volume peaks, patterns and agent workloads for shift planning.

The input may contain duplicate contacts; each contact is counted once.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import ONE_HOUR, TIMEZONE, DayRange
from tallydesk.functions.clock import (
    in_day_range,
    local_day,
    local_hour,
    add_duration,
    iso_weekday,
)
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.contacts import count_contacts, filter_by_queues
from tallydesk.operators.graphs import connected_components
from tallydesk.sources.scratch import materialize

_SLOT = ("queue_id", "week_day", "local_hour")

# The step size must divide 15 minutes evenly so that no step crosses midnight in any time zone.
_STEPS_PER_HOUR = 20
_STEP_SECONDS = ONE_HOUR.seconds // _STEPS_PER_HOUR


def _clock_hour_counts(contacts: DataFrame, days: DayRange, zone: str) -> DataFrame:
    counts = count_contacts(
        contacts.filter(in_day_range("queued_at", days, zone)),
        "queue_id",
        local_day("queued_at", zone).alias("day"),
        local_hour("queued_at", zone).alias("local_hour"),
    )
    return counts.withColumn("week_day", iso_weekday("day"))


def _weekday_occurrences(days: DayRange) -> Column:
    counts = Counter(day.isoweekday() for day in days)
    return F.element_at(
        F.lit([counts[weekday] for weekday in range(1, 8)]), F.col("week_day")
    )


def weekday_hour_profile(
    contacts: DataFrame, queues: DataFrame, days: DayRange, zone: str = TIMEZONE
) -> DataFrame:
    """Compute mean volume, maximum volume and idle days per queue, weekday and local hour."""
    slot_stats = (
        _clock_hour_counts(filter_by_queues(contacts, queues), days, zone)
        .groupBy(*_SLOT)
        .agg(
            F.sum("contacts").alias("contacts"),
            F.max("contacts").alias("max_contacts"),
            F.count("*").alias("busy_days"),
        )
    )
    n_days = _weekday_occurrences(days)
    return (
        queues.withColumn("week_day", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(slot_stats, list(_SLOT), "left")
        .fillna(0, ["contacts", "max_contacts", "busy_days"])
        .select(
            *_SLOT,
            F.try_divide("contacts", n_days).alias("avg_contacts"),
            "max_contacts",
            (n_days - F.col("busy_days")).cast("int").alias("idle_days"),
        )
    )


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    size = F.array_size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def volume_anomalies(
    contacts: DataFrame, days: DayRange, zone: str = TIMEZONE, min_score: float = 4
) -> DataFrame:
    """Find hours with volume far above the median for the same queue, weekday and local hour.

    The score is the excess divided by the median absolute deviation (MAD). The divisor is floored
    at the median's Poisson noise and at one contact to avoid false positives on low-volume queues.
    """
    # Each slot's list has at most one entry per week of the range, regardless of contact volume.
    slots = (
        _clock_hour_counts(contacts, days, zone)
        .groupBy(*_SLOT)
        .agg(F.collect_list(F.struct("day", "contacts")).alias("busy"))
    )
    zeros = F.array_repeat(
        F.lit(0).cast("long"), _weekday_occurrences(days) - F.array_size("busy")
    )
    median = F.col("usual")
    score = (F.col("contacts") - median) / F.greatest(
        "spread", F.sqrt(median), F.lit(1.0)
    )
    return (
        slots.withColumn("peers", F.concat("busy.contacts", zeros))
        .withColumn("usual", _median(F.col("peers")))
        .withColumn(
            "spread", _median(F.transform("peers", lambda x: F.abs(x - median)))
        )
        .select("queue_id", "local_hour", "usual", "spread", F.inline("busy"))
        .select(
            "queue_id",
            "day",
            "local_hour",
            "contacts",
            median,
            "spread",
            score.alias("score"),
        )
        .filter(F.col("score") > min_score)
    )


def _peak_candidates(bucketed: DataFrame, zone: str) -> DataFrame:
    """Return the time steps in which a day's peak hour may end, with each step's starting load.

    Within a step, the peak load is bounded above by the starting load plus the step's arrivals,
    and below by the ending load. These bounds prune most steps.
    """
    queue_window = Window.partitionBy("queue_id").orderBy("step")

    def sum_arrivals(steps_back: int) -> Column:
        frame = queue_window.rangeBetween(Window.unboundedPreceding, -steps_back)
        return F.coalesce(F.sum("arrivals").over(frame), F.lit(0))

    daily = Window.partitionBy("queue_id", "day")
    return (
        count_contacts(bucketed, "queue_id", "step", name="arrivals")
        .withColumns(
            {
                "day": local_day(
                    F.timestamp_seconds(F.col("step") * _STEP_SECONDS), zone
                ),
                "load_at_start": sum_arrivals(1) - sum_arrivals(_STEPS_PER_HOUR + 1),
                "load_at_end": sum_arrivals(0) - sum_arrivals(_STEPS_PER_HOUR),
            }
        )
        .withColumns(
            {
                "contacts": F.sum("arrivals").over(daily),
                "reached": F.max("load_at_end").over(daily),
            }
        )
        .filter(F.col("load_at_start") + F.col("arrivals") >= F.col("reached"))
        .select(
            "queue_id",
            F.col("step").alias("candidate"),
            "day",
            "contacts",
            "load_at_start",
        )
    )


def busiest_windows(contacts: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Find the busiest 60-minute sliding window ending at a contact, per queue and day.

    Counts per three-minute step identify candidate peaks. Individual contacts are sorted only
    within those steps: each increments the load on arrival and decrements it an hour later.
    The result is exact.
    """
    step = F.floor(F.unix_seconds("queued_at") / _STEP_SECONDS)
    bucketed = contacts.filter(all_not_null("queue_id", "queued_at")).withColumn(
        "step", step
    )
    candidates = materialize(_peak_candidates(bucketed, zone))
    edge_steps = F.array("candidate", F.col("candidate") - _STEPS_PER_HOUR)

    is_arrival = F.col("step") == F.col("candidate")
    event_ts = F.when(is_arrival, F.col("queued_at")).otherwise(
        add_duration("queued_at", ONE_HOUR)
    )
    step_window = Window.partitionBy("queue_id", "candidate").orderBy("at")
    load_delta = F.when(F.col("arrives"), F.col("size")).otherwise(-F.col("size"))
    return (
        bucketed.join(
            candidates.withColumn("step", F.explode(edge_steps)), ["queue_id", "step"]
        )
        .groupBy(*candidates.columns, event_ts.alias("at"), is_arrival.alias("arrives"))
        .agg(F.count_distinct("contact_id").alias("size"))
        .withColumn(
            "load", F.col("load_at_start") + F.sum(load_delta).over(step_window)
        )
        .filter("arrives")
        .groupBy("queue_id", "day", "contacts")
        .agg(
            F.max("load").alias("peak_contacts"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_end"),
        )
    )


def agent_weeks(
    contacts: DataFrame, agents: DataFrame, zone: str = TIMEZONE
) -> DataFrame:
    """Compute contacts, active days, main queue and share of that queue per agent and week."""
    per_queue = materialize(
        contacts.filter(all_not_null("agent_id", "queued_at"))
        .withColumn("day", local_day("queued_at", zone))
        .groupBy("agent_id", F.trunc("day", "week").alias("week_start"), "queue_id")
        .agg(
            F.count_distinct("contact_id").alias("contacts"),
            F.bit_or(F.expr("shiftleft(1, weekday(day))")).alias("day_bits"),
        )
    )
    queue_totals = per_queue.groupBy(
        "week_start", F.col("queue_id").alias("main_queue_id")
    ).agg(F.sum("contacts").alias("queue_contacts"))
    return (
        per_queue.groupBy("agent_id", "week_start")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.bit_count(F.bit_or("day_bits")).alias("active_days"),
            F.min_by("queue_id", F.struct(-F.col("contacts"), "queue_id")).alias(
                "main_queue_id"
            ),
            F.max("contacts").alias("main_contacts"),
        )
        .join(materialize(queue_totals), ["week_start", "main_queue_id"])
        .join(agents, "agent_id", "left")
        .select(
            "agent_id",
            "week_start",
            "username",
            "contacts",
            "active_days",
            "main_queue_id",
            (F.col("main_contacts") / F.col("queue_contacts")).alias("share_of_queue"),
        )
    )


def staffing_pools(contacts: DataFrame, min_contacts: int = 10) -> DataFrame:
    """Find connected components of agents and queues, requiring ``min_contacts`` per edge.

    Each agent is mapped to their minimum queue id, so the iterative connected components search
    runs on queues only. A pool's id is its minimum queue id.
    """
    edges = materialize(
        contacts.filter(all_not_null("agent_id", "queue_id"))
        .groupBy("agent_id", "queue_id")
        .agg(F.count_distinct("contact_id").alias("contacts"))
        .filter(F.col("contacts") >= min_contacts)
    )
    agent_nodes = edges.groupBy("agent_id").agg(F.min("queue_id").alias("node"))
    queue_edges = (
        edges.join(agent_nodes, "agent_id").select("queue_id", "node").toDF("a", "b")
    )
    components = connected_components(queue_edges).withColumnRenamed(
        "component", "pool_id"
    )
    queues = materialize(
        components.join(agent_nodes.groupBy("node").count(), "node", "left")
    )
    pool_sizes = queues.groupBy("pool_id").agg(
        F.sum("count").alias("pool_agents"), F.count("*").alias("pool_queues")
    )

    def select_members(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("member_kind"), F.col(id_col).alias("member_id"), "node"
        )

    return (
        select_members(agent_nodes, "agent", "agent_id")
        .unionByName(select_members(queues, "queue", "node"))
        .join(queues.join(pool_sizes, "pool_id"), "node")
        .select("member_kind", "member_id", "pool_id", "pool_agents", "pool_queues")
    )
