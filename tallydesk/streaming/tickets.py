"""Streaming jobs over the ticket change feed and raw issue pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE, DayRange
from tallydesk.functions.clock import to_micros, add_duration
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.backlog import daily_flows, ledgers_from_flows
from tallydesk.operators.history import VERSION_ORDER
from tallydesk.operators.tickets import filter_unresolved
from tallydesk.sources import pages
from tallydesk.sources.inputs import spread
from tallydesk.sources.keyed import KEY_BLOCK, append_new_rows
from tallydesk.sources.schemas import TICKET_COLUMNS
from tallydesk.sources.scratch import cached
from tallydesk.sources.tables import Warehouse
from tallydesk.streaming.job import Batch, StreamingJob, advance_clock
from tallydesk.streaming.state import (
    SIGN,
    ChangeLog,
    CurrentTickets,
    add_counts,
    is_applied,
    with_sign,
    with_week,
)


def select_ticket_versions(batch: Batch, *columns: str) -> DataFrame:
    """Select the key, version columns and ``columns`` from the batch's ticket updates."""
    return batch["ticket_updates"].select("ticket_key", *VERSION_ORDER, *columns)


class TicketsFromPages(StreamingJob):
    """Maintain the last fetched state of each ticket. Each invalid page is quarantined once."""

    feeds = ("issue_pages",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.tickets = CurrentTickets(warehouse, pages.FETCH_ORDER)
        self.quarantine = warehouse.table("quarantine/issue_pages", partition_by="week")
        self.appended = [self.tickets, self.quarantine]

    def apply(self, batch: Batch, batch_id: int) -> None:
        classified_pages = pages.judge_pages(
            spread(batch["issue_pages"]), pages.ISSUE_PAGES
        )
        with cached(pages.drop_usable_bodies(classified_pages)) as cached_pages:
            issues = pages.issues_from_pages(cached_pages)
            self.tickets.merge(issues.filter(all_not_null("ticket_key")), batch_id)
            rejected = with_week(pages.rejected_pages(cached_pages), "fetched_at")
            append_new_rows(self.quarantine, rejected, "page_id")

    def result(self) -> DataFrame:
        return self.tickets.read().select(*TICKET_COLUMNS, "page_id")


class TicketMerge(StreamingJob):
    """Upsert the change feed into a table seeded from the ``initial`` snapshot.

    Snapshot rows have a null ``update_id``, so an update with equal ``updated`` takes precedence.
    """

    feeds = ("ticket_updates",)

    def __init__(self, warehouse: Warehouse, initial: DataFrame) -> None:
        super().__init__(warehouse)
        self.initial = initial
        self.tickets = CurrentTickets(warehouse)
        self.appended = [self.tickets]

    def apply(self, batch: Batch, batch_id: int) -> None:
        null_update_id = F.lit(None).cast("long").alias("update_id")
        self.tickets.start_with(self.initial.select(*TICKET_COLUMNS, null_update_id))
        self.tickets.merge(
            batch["ticket_updates"].select(*TICKET_COLUMNS, "update_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.tickets.read().drop(KEY_BLOCK)


class BacklogLedgers(StreamingJob):
    """Maintain each listed project's backlog ledger. Reopening a ticket retracts its resolution."""

    feeds = ("ticket_updates",)

    def __init__(
        self,
        warehouse: Warehouse,
        openings: DataFrame,
        days: DayRange,
        zone: str = TIMEZONE,
    ) -> None:
        super().__init__(warehouse)
        self.openings = openings
        self.days = days
        self.zone = zone
        self.tickets = CurrentTickets(warehouse)
        self.flows = warehouse.table("state/daily_flows")
        self.ledgers = warehouse.table("backlog_ledgers")
        self.appended = [self.tickets]

    def apply(self, batch: Batch, batch_id: int) -> None:
        keys = ["project", "day"]
        flow_cols = ["created", "resolved"]
        changes = self.tickets.merge(
            select_ticket_versions(batch, "project", *flow_cols), batch_id
        )
        deltas = daily_flows(changes, ["project", SIGN], self.zone).select(
            *keys, *((F.col(name) * F.col(SIGN)).alias(name) for name in flow_cols)
        )
        add_counts(self.flows, deltas, keys, batch_id)
        self.ledgers.replace(
            ledgers_from_flows(self.flows.read(), self.openings, self.days)
        )

    def result(self) -> DataFrame:
        return self.ledgers.read()


class UnresolvedBoard(StreamingJob):
    """Count unresolved tickets per project and channel, regardless of creation date.

    Aggregates are stored per key block and updated incrementally. A minimum does not support
    retraction, so a block is recomputed when one of its oldest tickets is removed from the board.
    """

    feeds = ("ticket_updates",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.tickets = CurrentTickets(warehouse)
        self.blocks = warehouse.table("state/block_boards")
        self.board = warehouse.table("unresolved_board")
        self.appended = [self.tickets]

    @staticmethod
    def _entries(changes: DataFrame) -> DataFrame:
        """Aggregate signed changes into count deltas by block, project, channel and ``created``."""
        return (
            filter_unresolved(changes)
            .filter(all_not_null("channel"))
            .groupBy(
                KEY_BLOCK,
                "project",
                "channel",
                F.col("created").alias("oldest_created"),
            )
            .agg(
                F.sum(SIGN).alias("unresolved_count"),
                F.sum(F.col(SIGN) * F.isnull("assignee").cast("int")).alias(
                    "unassigned"
                ),
            )
        )

    @staticmethod
    def _totals(entries: DataFrame, *group_cols: str) -> DataFrame:
        has_positive_count = F.col("unresolved_count") > 0
        totals = entries.groupBy(*group_cols, "project", "channel").agg(
            F.sum("unresolved_count").alias("unresolved_count"),
            F.sum("unassigned").alias("unassigned"),
            F.min(F.when(has_positive_count, F.col("oldest_created"))).alias(
                "oldest_created"
            ),
        )
        return totals.filter(has_positive_count)

    def _adjust_blocks(self, changes: DataFrame, batch_id: int) -> None:
        deltas = self._entries(changes)
        stored = self.blocks.read(like=deltas)
        retractions = deltas.filter(F.col("unresolved_count") < 0)
        stale_blocks = self.tickets.table.partitions_of(
            retractions.join(
                stored, [KEY_BLOCK, "channel", "oldest_created"], "left_semi"
            )
        )
        adjusted = stored.unionByName(deltas).filter(
            ~F.col(KEY_BLOCK).isin(stale_blocks)
        )
        entries = adjusted.unionByName(
            self._entries(with_sign(self.tickets.read(stale_blocks)))
        )
        self.blocks.replace(self._totals(entries, KEY_BLOCK), batch_id=batch_id)

    def apply(self, batch: Batch, batch_id: int) -> None:
        columns = "project", "channel", "status_snapshot", "assignee", "created"
        changes = self.tickets.merge(select_ticket_versions(batch, *columns), batch_id)
        if not is_applied(self.blocks, batch_id):
            self._adjust_blocks(changes, batch_id)
        self.board.replace(self._totals(self.blocks.read()))

    def result(self) -> DataFrame:
        return self.board.read()


class StaleTicketAlerts(StreamingJob):
    """Maintain alerts for unresolved tickets that have not been updated for ``stale_after``.

    Staleness is measured against the feed's high watermark (the maximum ``received_at`` so far),
    so a replay raises the same alerts. A ticket can become stale without receiving any new rows,
    and its alert is cleared when it is updated.
    """

    feeds = ("ticket_updates",)

    def __init__(
        self, warehouse: Warehouse, stale_after: timedelta = timedelta(hours=72)
    ) -> None:
        super().__init__(warehouse)
        self.quiet = stale_after
        self.tickets = CurrentTickets(warehouse)
        self.alerts = ChangeLog(
            warehouse.table("stale_ticket_alerts", partition_by=KEY_BLOCK)
        )
        self.appended = [self.tickets, self.alerts]

    def _is_due(self, high_watermark: int | None) -> Column:
        if high_watermark is None:
            return F.lit(False)
        return F.col("updated") <= F.timestamp_micros(
            F.lit(high_watermark - to_micros(self.quiet))
        )

    def apply(self, batch: Batch, batch_id: int) -> None:
        changes = self.tickets.merge(
            select_ticket_versions(batch, "assignee", "status_snapshot"), batch_id
        )
        previous_watermark = self.alerts.table.notes.get("clock")
        high_watermark = advance_clock(previous_watermark, batch, "ticket_updates")

        # Tickets are sorted by `updated`, so file statistics skip data outside this narrow range.
        newly_stale = self.tickets.read().filter(
            self._is_due(high_watermark) & ~self._is_due(previous_watermark)
        )
        stale_changes = filter_unresolved(
            changes.filter(self._is_due(previous_watermark)).unionByName(
                with_sign(newly_stale)
            )
        )
        due_at = add_duration("updated", self.quiet).alias("due_at")
        alerts = stale_changes.select(
            "ticket_key", "assignee", "status_snapshot", due_at, KEY_BLOCK, SIGN
        )
        self.alerts.record(alerts, batch_id, clock=high_watermark)

    def result(self) -> DataFrame:
        return self.alerts.read().drop(KEY_BLOCK)
