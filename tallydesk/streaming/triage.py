"""Streaming triage that scores each new ticket once, using its first received version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.models.triage import INTAKE_COLUMNS, TriageModels
from tallydesk.sources.keyed import KEY_BLOCK
from tallydesk.sources.tables import Warehouse
from tallydesk.streaming.job import Batch, StreamingJob
from tallydesk.streaming.state import SIGN, CurrentTickets, is_applied

TRIAGE_COLUMNS = ("ticket_key", "update_id", "predicted_hours", "risk", "suggested")


class IntakeTriage(StreamingJob):
    """Use saved models to score tickets whose intake row has ``created`` at or after ``since``.

    The intake row is a ticket's first row by ``received_at`` and ``update_id``. It is also stored
    for older tickets so that a later version is not mistaken for a new ticket. Batches only append
    unless files are read out of order, in which case an earlier row replaces the one already scored.
    """

    feeds = ("ticket_updates",)

    def __init__(
        self, warehouse: Warehouse, models: TriageModels, since: datetime
    ) -> None:
        super().__init__(warehouse)
        self.models, self.since = models, since
        self.intakes = CurrentTickets(
            warehouse, ["sooner", "lower_id"], "state/intake_rows"
        )
        self.triage = warehouse.table("intake_triage", partition_by=KEY_BLOCK)
        self.appended = [self.intakes, self.triage]

    def apply(self, batch: Batch, batch_id: int) -> None:
        if is_applied(self.triage, batch_id):
            return
        # Bitwise NOT reverses the sort order, so the merge keeps the earliest arrival.
        versions = batch["ticket_updates"].select(
            "ticket_key",
            "update_id",
            *INTAKE_COLUMNS,
            F.bitwise_not(F.unix_micros("received_at")).alias("sooner"),
            F.bitwise_not("update_id").alias("lower_id"),
        )
        changes = self.intakes.merge(versions, batch_id).filter(
            F.col("created") >= F.lit(self.since)
        )
        inserts, retractions = (changes.filter(F.col(SIGN) == sign) for sign in (1, -1))
        scored = self.models.score(inserts).select(*TRIAGE_COLUMNS, KEY_BLOCK)
        if affected_partitions := self.triage.partitions_of(retractions):
            unchanged = self.triage.read(affected_partitions).join(
                retractions, "ticket_key", "left_anti"
            )
            scored = scored.unionByName(unchanged)
        self.triage.replace_partitions(scored, affected_partitions, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.triage.read().select(*TRIAGE_COLUMNS)
