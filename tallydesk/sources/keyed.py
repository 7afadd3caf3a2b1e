"""Partitioning and deduplicated appends for tables with one row per key."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.sources.scratch import cached
from tallydesk.sources.tables import Table

KEY_BLOCK = "key_block"

# Each block spans MIN_BLOCK_WIDTH ticket numbers plus a BLOCK_GROWTH fraction of all preceding
# numbers. Changing any of these values requires rewriting the ticket tables.
MIN_BLOCK_WIDTH = 1_000_000
BLOCK_GROWTH = 0.002
UNNUMBERED_BLOCKS = 64


def with_key_block(tickets: DataFrame) -> DataFrame:
    """Add ``key_block``, a stable partition column derived only from the ticket key.

    Ticket numbers are sequential, so range partitioning keeps active tickets in the last few
    blocks, whereas hash partitioning would spread each batch of updates across the whole table.
    Blocks widen as the numbers grow, so even a trillion tickets need fewer than 4,000 partitions.
    Keys without a number are hashed into separate, negative-numbered blocks.
    """
    ticket_number = F.regexp_extract("ticket_key", r"(\d{1,15})\D*\z", 1).try_cast(
        "long"
    )
    range_block = F.floor(
        F.log1p(ticket_number / MIN_BLOCK_WIDTH * BLOCK_GROWTH) / BLOCK_GROWTH
    )
    hash_block = -1 - F.pmod(F.xxhash64("ticket_key"), UNNUMBERED_BLOCKS)
    return tickets.withColumn(
        KEY_BLOCK, F.coalesce(range_block, hash_block).cast("int")
    )


def append_new_rows(table: Table, df: DataFrame, key: str, **notes: Any) -> None:
    """Deduplicate ``df`` and append the rows whose ``key`` is not already in ``table``.

    Rows with the same key must be exact duplicates. They therefore share a partition, so only
    the partitions present in ``df`` are scanned.
    """
    if not table.exists:
        table.append(df.distinct(), **notes)
        return
    existing_df = table.read(table.partitions_of(df))
    incoming_keys = df.select(key).distinct()
    # Join only the key columns. A small batch is broadcast, which avoids shuffling the table.
    with cached(
        existing_df.select(key).join(incoming_keys, key, "left_semi")
    ) as duplicate_keys:
        new_df = (
            df.join(duplicate_keys, key, "left_anti") if duplicate_keys.count() else df
        )
        table.append(new_df.select(*df.columns).distinct(), **notes)
