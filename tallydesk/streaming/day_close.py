"""Close report days based on streaming feed progress rather than a fixed morning schedule."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, DayRange, ReportRules, start_of_day_utc
from tallydesk.functions.clock import hour_since, local_day, add_duration
from tallydesk.functions.measures import all_not_null
from tallydesk.jobs.backfill import completed_days, count_published_rows
from tallydesk.jobs.reports import publish_days
from tallydesk.operators.contacts import filter_by_queues
from tallydesk.operators.history import VERSION_ORDER
from tallydesk.operators.picking import latest_per_key
from tallydesk.session import run_concurrently
from tallydesk.sources.scratch import cached, scratch_scope
from tallydesk.sources.tables import Warehouse
from tallydesk.streaming.job import ARRIVAL_COLUMNS, ROW_ID_COLUMNS, Batch, StreamingJob
from tallydesk.streaming.state import append_if_any, append_once, is_applied

# Event-time column that determines a row's report day, per feed.
_EVENT_TIME = {"contacts": "queued_at", "ticket_updates": "created"}


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


class DayClose(StreamingJob):
    """Publish each day's five reports once, as soon as both feeds have advanced past that day.

    A feed advances past a day with the first row that arrives at least ``grace`` after the day
    ends. The day closes at the later of the two feeds' first such arrivals. Reports include every
    row that arrived up to that time, regardless of where batch boundaries fall in the combined
    arrival order.

    Rows that arrive later, or belong to an already closed day or one before ``first_day``, go to
    ``corrections`` and never change a report. Rows without an event time are quarantined.

    The first batch creates the job's own tables. Later batches write only the tables they change.
    """

    feeds = deduplicated = ("contacts", "ticket_updates")

    def __init__(
        self,
        warehouse: Warehouse,
        queues: DataFrame,
        first_day: date,
        rules: ReportRules = DEFAULT_RULES,
        grace: timedelta = timedelta(0),
    ) -> None:
        super().__init__(warehouse)
        self.queues = queues
        self.first_day = first_day
        self.rules = rules
        self.grace = grace
        table_layout = {"partition_by": "week", "sort_by": ["report_day", "feed"]}
        self.waiting = warehouse.table("state/waiting", **table_layout)
        self.corrections = warehouse.table("corrections", **table_layout)
        self.quarantine = warehouse.table("quarantine/undated", partition_by="week")
        self.first_arrivals = warehouse.table("state/first_arrivals")
        self.closed = completed_days(warehouse)
        self.appended = [self.waiting, self.corrections, self.quarantine, self.closed]

    def _dated(self, feed: str, rows: DataFrame) -> DataFrame:
        event_time_col = _EVENT_TIME[feed]
        arrival_col = ARRIVAL_COLUMNS[feed]
        return rows.select(
            local_day(event_time_col, self.rules.zone).alias("report_day"),
            F.lit(feed).alias("feed"),
            F.col(ROW_ID_COLUMNS[feed]).alias("row_id"),
            F.col(arrival_col).alias("arrived_at"),
            F.trunc(
                local_day(F.coalesce(event_time_col, arrival_col), self.rules.zone),
                "week",
            ).alias("week"),
            F.struct(*rows.columns).alias(feed),
        )

    def _hold(self, rows: DataFrame, first_open_day: date, batch_id: int) -> None:
        """Buffer rows for open days and drop the partitions of fully closed weeks."""
        if not is_applied(self.waiting, batch_id):
            closed_weeks = [
                week
                for week in self.waiting.partitions
                if week < str(_week_start(first_open_day))
            ]
            pending_rows = rows.filter(F.col("report_day") >= first_open_day)
            if closed_weeks or not self.waiting.exists or not pending_rows.isEmpty():
                self.waiting.replace_partitions(
                    pending_rows, closed_weeks, batch_id=batch_id
                )

    def _note_arrivals(self, rows: DataFrame) -> None:
        """Record the first arrival per feed and day, with day boundaries delayed by ``grace``."""
        day = local_day(add_duration("arrived_at", -self.grace), self.rules.zone)
        arrivals = rows.select("feed", day.alias("day"), "arrived_at")
        stored = self.first_arrivals.read(like=arrivals)
        grouped = stored.unionByName(arrivals).groupBy("feed", "day")
        first_arrivals = grouped.agg(F.min("arrived_at").alias("arrived_at"))
        if not (
            self.first_arrivals.exists and first_arrivals.subtract(stored).isEmpty()
        ):
            self.first_arrivals.replace(first_arrivals)

    def _closings(self, first_open_day: date) -> DataFrame:
        """Return each open ``report_day`` both feeds have advanced past, with its ``closed_at``."""
        previous_arrival_day = F.lag("day").over(
            Window.partitionBy("feed").orderBy("day")
        )
        return (
            self.first_arrivals.read()
            .filter(F.col("day") > first_open_day)
            .withColumn(
                "since", F.coalesce(previous_arrival_day, F.lit(first_open_day))
            )
            .withColumn(
                "report_day", F.explode(F.sequence("since", F.date_sub("day", 1)))
            )
            .groupBy("report_day")
            .agg(F.max("arrived_at").alias("closed_at"), F.count("*").alias("feeds"))
            .filter(F.col("feeds") == len(self.feeds))
            .drop("feeds")
        )

    def _publish(self, on_time_rows: DataFrame, days: DayRange) -> None:
        if not days:
            return
        contacts, updates = (
            on_time_rows.filter(F.col("feed") == feed).select("report_day", f"{feed}.*")
            for feed in self.feeds
        )
        tickets = latest_per_key(updates, ["report_day", "ticket_key"], VERSION_ORDER)
        hour = hour_since(
            "queued_at", start_of_day_utc(days.start, self.rules.zone)
        ).alias("hour_start")
        metrics = (
            filter_by_queues(contacts, self.queues)
            .groupBy("queue_id", hour)
            .agg(F.count("*").alias("contacts_queued"))
        )
        with scratch_scope(self.warehouse.spark):
            publish_days(
                self.warehouse, tickets, metrics, self.queues, days, self.rules
            )

    def apply(self, batch: Batch, batch_id: int) -> None:
        if is_applied(self.closed, batch_id):
            return
        spark = self.warehouse.spark
        day = F.col("report_day")
        first_open_day = date.fromisoformat(
            self.closed.notes.get("open_from", str(self.first_day))
        )
        feed_dfs = (self._dated(feed, batch[feed]) for feed in self.feeds)
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
        )
        undated = rows.filter(~all_not_null("report_day")).withColumn(
            "reason", F.lit("no_event_time")
        )
        ingest_tasks = [
            partial(self._hold, rows, first_open_day, batch_id),
            partial(append_if_any, self.quarantine, undated, batch_id),
            partial(self._note_arrivals, rows),
        ]
        run_concurrently(spark, ingest_tasks)

        with cached(self._closings(first_open_day)) as close_times:
            days = DayRange(
                first_open_day, first_open_day + timedelta(days=close_times.count())
            )
            buffered = self.waiting.read(map(_week_start, days)).filter(
                day.between(days.start, days.last)
            )
            buffered = buffered.join(close_times, "report_day")
            is_on_time = F.col("arrived_at") <= F.col("closed_at")
            late_rows = rows.filter(day < first_open_day).unionByName(
                buffered.filter(~is_on_time).drop("closed_at")
            )
            close_tasks = [
                partial(self._publish, buffered.filter(is_on_time), days),
                partial(append_if_any, self.corrections, late_rows, batch_id),
            ]
            run_concurrently(spark, close_tasks)
            if days or not self.closed.exists:
                append_once(
                    self.closed,
                    close_times.coalesce(1),
                    batch_id,
                    open_from=str(days.end),
                )

    def result(self) -> DataFrame:
        """Return daily row counts for each report and for corrections.

        Days before ``first_day`` appear with a null ``closed_at`` if they have corrections.
        """
        late_counts = (
            self.corrections.read()
            .groupBy("report_day")
            .agg(
                F.count_if(F.col("feed") == "contacts").alias("late_contacts"),
                F.count_if(F.col("feed") == "ticket_updates").alias("late_updates"),
            )
        )
        return (
            count_published_rows(self.warehouse)
            .join(late_counts, "report_day", "full")
            .fillna(0)
        )
