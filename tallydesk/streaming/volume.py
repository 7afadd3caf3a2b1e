"""Streaming aggregation of inbound volume across the contact and ticket feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, PHONE_CHANNEL, ReportRules
from tallydesk.functions.clock import local_day, local_hour
from tallydesk.functions.labels import day_part
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.contacts import exclude_queues, filter_by_queues
from tallydesk.operators.tickets import daily_cohorts, filter_by_channels
from tallydesk.sources.tables import Warehouse
from tallydesk.streaming.job import Batch, StreamingJob
from tallydesk.streaming.state import SIGN, CurrentTickets, add_counts, with_sign
from tallydesk.streaming.tickets import select_ticket_versions

_VOLUME_KEY = ("report_day", "channel", "day_part")


class ChannelVolume(StreamingJob):
    """Count inbound volume per day, channel and day part. The feeds may advance independently."""

    feeds = ("contacts", "ticket_updates")
    deduplicated = ("contacts",)

    def __init__(
        self,
        warehouse: Warehouse,
        queues: DataFrame,
        rules: ReportRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(warehouse)
        self.queues = exclude_queues(queues, rules.excluded_queues)
        self.rules = rules
        self.tickets = CurrentTickets(warehouse)
        self.volumes = warehouse.table("channel_volume")
        self.appended = [self.tickets]

    def apply(self, batch: Batch, batch_id: int) -> None:
        changes = self.tickets.merge(
            select_ticket_versions(batch, "project", "channel", "created"), batch_id
        )
        written_tickets = filter_by_channels(
            daily_cohorts(changes, self.rules), self.rules.written_channels
        )
        calls = with_sign(
            filter_by_queues(
                batch["contacts"].filter(all_not_null("queued_at")), self.queues
            )
        )
        arrivals = written_tickets.select("created", "channel", SIGN).union(
            calls.select("queued_at", F.lit(PHONE_CHANNEL), SIGN)
        )
        counts = arrivals.groupBy(
            local_day("created", self.rules.zone).alias("report_day"),
            "channel",
            day_part(local_hour("created", self.rules.zone)).alias("day_part"),
        ).agg(F.sum(SIGN).alias("volume"))
        add_counts(self.volumes, counts, _VOLUME_KEY, batch_id)

    def result(self) -> DataFrame:
        return self.volumes.read()
