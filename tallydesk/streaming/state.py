"""State tables that streaming jobs update incrementally.

Spark may redeliver the last batch after a restart. To stay idempotent, a write commits the batch
ID atomically with its rows and is skipped if that ID is already recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.clock import local_week
from tallydesk.operators.history import VERSION_ORDER
from tallydesk.operators.picking import latest_per_key
from tallydesk.sources.keyed import KEY_BLOCK, with_key_block
from tallydesk.sources.tables import Table, Warehouse

SIGN = "sign"
_BATCH_ID_COLUMN = "batch_id"


def is_applied(table: Table, batch_id: int) -> bool:
    """Return whether the current batch has already been committed to the table."""
    return table.notes.get(_BATCH_ID_COLUMN) == batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int, **metadata: Any) -> None:
    """Append a batch's rows unless an earlier attempt already committed them."""
    if not is_applied(table, batch_id):
        table.append(rows, batch_id=batch_id, **metadata)


def append_if_any(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Like ``append_once``, but skip the write if the table exists and ``rows`` is empty."""
    if not (table.exists and rows.isEmpty()):
        append_once(table, rows, batch_id)


def with_week(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the ``week`` partition column for time-based state. Rows are rarely over a week late."""
    return rows.withColumn("week", local_week(time_col, "UTC"))


def with_sign(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Add the change log ``sign`` column: 1 for an insert, -1 for a retraction."""
    return rows.withColumn(SIGN, F.lit(sign).cast("long"))


def add_counts(
    table: Table, counts: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's counts (all non-key columns) to the totals, dropping rows that reach zero."""
    if is_applied(table, batch_id):
        return
    count_cols = [name for name in counts.columns if name not in keys]
    affected_partitions = table.partitions_of(counts)
    combined = table.read(affected_partitions, like=counts).unionByName(counts)
    totals = combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    table.replace_partitions(
        totals.filter(sum(map(F.col, count_cols)) > 0),
        affected_partitions,
        batch_id=batch_id,
    )


def _net_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy(*changes.drop(SIGN, _BATCH_ID_COLUMN).columns)
    return grouped.agg(F.sum(SIGN).alias(SIGN)).filter(F.col(SIGN) != 0)


def _with_batch_id(changes: DataFrame, batch_id: int | None = None) -> DataFrame:
    return changes.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))


class ChangeLog:
    """A log of inserts and retractions for a table that is too large to rewrite.

    A row is current if its signs sum to 1.
    """

    def __init__(self, table: Table) -> None:
        self.table = table

    def read(
        self,
        partitions: Iterable[Any] | None = None,
        like: DataFrame | None = None,
        pick: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the current rows, applying the ``pick`` filter before the shuffle."""
        if like is not None and not self.table.exists:
            return like.limit(0)
        return _net_changes(pick(self.table.read(partitions))).drop(SIGN)

    def record(self, changes: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Append a batch's net changes, omitting those that cancel out."""
        append_once(
            self.table,
            _with_batch_id(_net_changes(changes), batch_id),
            batch_id,
            **metadata,
        )

    def exchange(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Retract ``old_rows`` and insert ``new_rows``. Rows present in both are not written."""
        self.record(with_sign(new_rows).unionByName(with_sign(old_rows, -1)), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the signed changes for ``batch_id``, which must be the last recorded batch."""
        written = self.table.read(self.table.last_written)
        return written.filter(F.col(_BATCH_ID_COLUMN) == batch_id).drop(
            _BATCH_ID_COLUMN
        )

    def compact(self, min_writes: int) -> None:
        """Compact partitions with at least ``min_writes`` writes, keeping only current rows."""
        self.table.compact(
            min_writes, lambda changes: _with_batch_id(_net_changes(changes))
        )


class CurrentTickets(ChangeLog):
    """The latest version of each ticket according to ``order``, partitioned by key block.

    Files are sorted by ``order`` so that queries over a narrow time range can skip most of them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        order: Sequence[str] = VERSION_ORDER,
        name: str = "current_tickets",
    ) -> None:
        super().__init__(warehouse.table(name, partition_by=KEY_BLOCK, sort_by=order))
        self._order = order

    def start_with(self, tickets: DataFrame) -> None:
        """Initialize the table with one version per ticket if it does not exist yet."""
        if not self.table.exists:
            self.table.replace(_with_batch_id(with_sign(with_key_block(tickets))))

    def merge(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ticket versions and return the resulting signed changes."""
        if not is_applied(self.table, batch_id):
            versions = with_key_block(versions)
            keys = versions.select("ticket_key").distinct()
            existing = self.read(
                self.table.partitions_of(versions),
                like=versions,
                pick=lambda stored: stored.join(keys, "ticket_key", "left_semi"),
            )
            latest = latest_per_key(
                existing.unionByName(versions), ["ticket_key"], self._order
            )
            self.exchange(existing, latest, batch_id)
        return self.changes(batch_id)
