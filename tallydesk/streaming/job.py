"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydesk.sources.scratch import cached
from tallydesk.sources.tables import Table, Warehouse
from tallydesk.streaming.state import ChangeLog

Batch = Mapping[str, DataFrame]

# Column that defines the arrival order of each feed.
ARRIVAL_COLUMNS = {
    "contacts": "exported_at",
    "ticket_updates": "received_at",
    "issue_pages": "page_id",
}
# Deduplication key for each feed.
ROW_ID_COLUMNS = {"contacts": "contact_id", "ticket_updates": "update_id"}

# Compact a partition once this many batches have appended to it.
COMPACT_AFTER = 32


class StreamingJob(ABC):
    """Base class for jobs that apply micro-batches from ``feeds`` to their own warehouse tables.

    Feeds listed in ``deduplicated`` are deduplicated by row ID, however late a duplicate arrives.
    """

    feeds: ClassVar[tuple[str, ...]]
    deduplicated: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.appended: list[Table | ChangeLog] = []

    @abstractmethod
    def apply(self, batch: Batch, batch_id: int) -> None:
        """Process each feed's new rows. The last batch may be redelivered after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def compact(self, min_writes: int = 2) -> None:
        """Compact the ``appended`` tables. By default, all superseded rows are removed."""
        for table in self.appended:
            table.compact(min_writes)

    def start(self, streams: Mapping[str, DataFrame], **trigger: Any) -> StreamingQuery:
        """Start the query with one stream per feed, or resume from the warehouse's checkpoint."""
        columns_by_feed = {feed: streams[feed].columns for feed in self.feeds}
        deduplicated_streams = {
            feed: streams[feed].dropDuplicates([ROW_ID_COLUMNS[feed]])
            for feed in self.deduplicated
        }
        streams = {**streams, **deduplicated_streams}
        tagged = (streams[feed].withColumn("feed", F.lit(feed)) for feed in self.feeds)
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged
        )

        def split_and_apply(batch_df: DataFrame, batch_id: int) -> None:
            batch = {
                feed: batch_df.filter(F.col("feed") == feed).select(*columns)
                for feed, columns in columns_by_feed.items()
            }
            self.apply(batch, batch_id)
            self.compact(COMPACT_AFTER)

        def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
            # The state store must process the whole batch once, even if the job skips a redelivery.
            with cached(batch_df):
                batch_df.count()
                split_and_apply(batch_df, batch_id)

        writer = combined.writeStream.foreachBatch(
            materialize_and_apply if deduplicated_streams else split_and_apply
        )
        writer = writer.option("checkpointLocation", f"{self.warehouse.path}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()


def advance_clock(high_watermark: int | None, batch: Batch, feed: str) -> int | None:
    """Return the feed's latest arrival time across this and prior batches in epoch microseconds."""
    batch_max = batch[feed].agg(F.unix_micros(F.max(ARRIVAL_COLUMNS[feed]))).first()[0]
    return max(
        (micros for micros in (high_watermark, batch_max) if micros is not None),
        default=None,
    )
