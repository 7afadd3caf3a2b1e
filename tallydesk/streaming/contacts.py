"""Streaming jobs over the contact feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import ONE_HOUR
from tallydesk.functions.clock import floor_time, local_week, add_duration
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.contacts import filter_by_queues, with_queue_name
from tallydesk.operators.spans import bucket_spans, merge_spans
from tallydesk.sources.scratch import cached
from tallydesk.sources.tables import Warehouse
from tallydesk.streaming.job import Batch, StreamingJob
from tallydesk.streaming.state import add_counts, is_applied, with_week

_QUARTER_HOUR = ONE_HOUR / 4
_SESSION_BOUND_COLUMNS = {"span_start": "first_queued", "span_end": "last_queued"}


def _queued_contacts(batch: Batch) -> DataFrame:
    return with_week(batch["contacts"].filter(all_not_null("queued_at")), "queued_at")


class HourlyContacts(StreamingJob):
    """Count queued and unanswered contacts per standard queue and hour, including late arrivals."""

    feeds = deduplicated = ("contacts",)

    def __init__(self, warehouse: Warehouse, queues: DataFrame) -> None:
        super().__init__(warehouse)
        self.queues = queues
        self.hours = warehouse.table("hourly_contacts", partition_by="week")

    def apply(self, batch: Batch, batch_id: int) -> None:
        keys = ["queue_id", "hour_start", "week"]
        counts = (
            filter_by_queues(_queued_contacts(batch), self.queues)
            .withColumn("hour_start", floor_time("queued_at", ONE_HOUR))
            .groupBy(*keys)
            .agg(
                F.count("*").alias("contacts_queued"),
                F.count_if(~all_not_null("agent_id")).alias("unanswered"),
            )
        )
        add_counts(self.hours, counts, keys, batch_id)

    def result(self) -> DataFrame:
        hourly_counts = with_queue_name(self.hours.read(), self.queues)
        return hourly_counts.select(
            "queue_id", "hour_start", "queue_name", "contacts_queued", "unanswered"
        )


class AgentSessions(StreamingJob):
    """Sessionize each agent's contacts, grouping consecutive contacts at most ``gap`` apart.

    Only sessions within ``gap`` of a new contact for the same agent are re-merged. They are merged
    as intervals, so a late contact can bridge two sessions without rereading older contacts.

    The table holds current sessions only. Its partition key, ``shelf``, combines the session's end
    week with one of ``agent_groups`` hash buckets. The bucket count must not change for an existing
    warehouse. A batch rewrites partitions with superseded sessions and appends to the others.
    """

    feeds = deduplicated = ("contacts",)

    def __init__(
        self,
        warehouse: Warehouse,
        gap: timedelta = timedelta(minutes=30),
        agent_groups: int = 8,
    ) -> None:
        super().__init__(warehouse)
        self.gap, self.agent_groups = gap, agent_groups
        self.sessions = warehouse.table(
            "agent_sessions", partition_by="shelf", sort_by=["last_queued"]
        )
        self.appended = [self.sessions]

    def _first_shelf(self, time_col: Column | str) -> Column:
        return F.floor(F.unix_date(local_week(time_col, "UTC")) / 7) * self.agent_groups

    def _shelved(self, spans: DataFrame) -> DataFrame:
        # Shuffle partitioning uses the same hash, so each task writes to only a few buckets.
        bucket = F.pmod(F.hash("agent_id"), self.agent_groups)
        bucketed_spans = spans.withColumn(
            "shelf", self._first_shelf("span_end") + bucket
        )
        return bucketed_spans.withColumnsRenamed(_SESSION_BOUND_COLUMNS)

    def _within_reach(self, new_spans: DataFrame) -> DataFrame:
        cutoff = add_duration(F.min("span_start"), -self.gap)
        cutoff_micros, min_partition = new_spans.agg(
            F.unix_micros(cutoff), self._first_shelf(cutoff)
        ).first()
        partitions = [
            x
            for x in self.sessions.partitions
            if cutoff_micros is not None and int(x) >= min_partition
        ]
        search_ranges = new_spans.select(
            F.col("agent_id").alias("agent"),
            add_duration("span_start", -self.gap).alias("since"),
            add_duration("span_end", self.gap).alias("until"),
        )
        overlap_conditions = [
            F.col("agent_id") == F.col("agent"),
            F.col("last_queued") >= F.col("since"),
            F.col("first_queued") <= F.col("until"),
        ]
        is_recent = F.col("last_queued") >= F.timestamp_micros(F.lit(cutoff_micros))
        stored = self.sessions.read(partitions, like=self._shelved(new_spans))
        return stored.filter(is_recent).join(
            search_ranges, overlap_conditions, "left_semi"
        )

    def apply(self, batch: Batch, batch_id: int) -> None:
        if is_applied(self.sessions, batch_id):
            return
        answered = _queued_contacts(batch).filter(all_not_null("agent_id"))
        keys = ["agent_id"]
        contact_count = F.count("*").alias("contacts")
        new_spans = bucket_spans(answered, keys, "queued_at", self.gap, contact_count)
        with cached(self._within_reach(new_spans)) as superseded:
            spans = new_spans.union(superseded.drop("shelf"))
            merged = merge_spans(
                spans, keys, self.gap, F.sum("contacts").alias("contacts")
            )
            sessions = self._shelved(merged)
            if affected_partitions := self.sessions.partitions_of(superseded):
                stored = self.sessions.read(affected_partitions)
                sessions = sessions.unionByName(
                    stored.join(superseded, [*keys, "first_queued"], "left_anti")
                )
            self.sessions.replace_partitions(
                sessions, affected_partitions, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("shelf")


def _with_adjacent_weeks(weeks: list[date]) -> list[date]:
    return sorted(
        {week + timedelta(weeks=offset) for week in weeks for offset in (-1, 0, 1)}
    )


def _explode_to_windows(quarter_hour_counts: DataFrame) -> DataFrame:
    """Explode each 15-minute bucket to eight windows: four containing it and the next four."""
    window_starts = F.sequence(
        add_duration("quarter", _QUARTER_HOUR - ONE_HOUR),
        add_duration("quarter", ONE_HOUR),
        F.lit(_QUARTER_HOUR),
    )
    return with_week(
        quarter_hour_counts.withColumn("window_start", F.explode(window_starts)),
        "window_start",
    )


class QueueSurges(StreamingJob):
    """Alert on sliding one-hour windows with at least ``factor`` times the prior hour's contacts.

    Counts are stored in 15-minute buckets. Alerts are recomputed wherever a batch changes a count,
    so a late contact can raise or retract an alert.
    """

    feeds = deduplicated = ("contacts",)

    def __init__(
        self,
        warehouse: Warehouse,
        queues: DataFrame,
        factor: float = 3,
        min_contacts: int = 3,
    ) -> None:
        super().__init__(warehouse)
        self.queues = queues
        self.factor = factor
        self.min_contacts = min_contacts
        self.quarters = warehouse.table("state/quarters", partition_by="week")
        self.alerts = warehouse.table("queue_surges", partition_by="week")

    def apply(self, batch: Batch, batch_id: int) -> None:
        keys = ["queue_id", "quarter", "week"]
        queued = filter_by_queues(_queued_contacts(batch), self.queues)
        bucketed = queued.withColumn("quarter", floor_time("queued_at", _QUARTER_HOUR))
        add_counts(self.quarters, bucketed.groupBy(*keys).count(), keys, batch_id)

        # A window can cross a week boundary, so include adjacent weeks for both alerts and counts.
        weeks = _with_adjacent_weeks(
            [date.fromisoformat(week) for week in self.quarters.last_written]
        )
        surges = self._surges(
            _explode_to_windows(self.quarters.read(_with_adjacent_weeks(weeks)))
        )
        self.alerts.replace_partitions(surges.filter(F.col("week").isin(weeks)), weeks)

    def _surges(self, windows: DataFrame) -> DataFrame:
        in_window = (F.col("quarter") >= F.col("window_start")).cast("int")
        threshold = F.greatest(
            F.col("contacts_before") * self.factor, F.lit(self.min_contacts)
        )
        return (
            windows.groupBy("queue_id", "window_start", "week")
            .agg(
                F.sum(F.col("count") * in_window).alias("contacts"),
                F.sum(F.col("count") * (1 - in_window)).alias("contacts_before"),
            )
            .filter(F.col("contacts") >= threshold)
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("week")
