"""Upsert fetched rows into stored data, tagging each result row with its merge outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.clock import is_later
from tallydesk.sources.schemas import METRIC_KEY, TICKET_COLUMNS

UNTOUCHED = "untouched"


def _outer_join_on_key(stored: DataFrame, fetched: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key`` into ``stored`` and ``fetched`` structs, each null if absent."""
    return stored.select(key, F.struct("*").alias("stored")).join(
        fetched.select(key, F.struct("*").alias("fetched")), key, "full"
    )


def merge_dimension(
    stored: DataFrame, fetched: DataFrame, key: str, name_column: str
) -> DataFrame:
    """Upsert ``name_column`` by ``key``, including any other fetched columns.

    ``outcome`` is ``added``, ``renamed``, ``same`` or ``unlisted``. Unlisted members are retained
    because historical contacts reference them and a page of the listing may have been lost.
    """
    old, new = F.col("stored"), F.col("fetched")
    outcome = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "unlisted")
        .when(old[name_column].eqNullSafe(new[name_column]), "same")
        .otherwise("renamed")
    )
    return _outer_join_on_key(stored.select(key, name_column), fetched, key).select(
        key,
        F.when(new.isNull(), old[name_column])
        .otherwise(new[name_column])
        .alias(name_column),
        old[name_column].alias("old_name"),
        *(
            new[column].alias(column)
            for column in fetched.columns
            if column not in (key, name_column)
        ),
        outcome.alias("outcome"),
    )


def merge_tickets(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert tickets, replacing the whole stored row only if the fetched ``updated`` is later.

    ``outcome`` is ``inserted``, ``replaced``, ``kept`` or ``untouched``. A null ``updated`` is
    treated as earlier than any timestamp.
    """
    old, new = F.col("stored"), F.col("fetched")
    is_newer = is_later(new["updated"], old["updated"])
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), UNTOUCHED)
        .when(is_newer, "replaced")
        .otherwise("kept")
    )
    latest = F.when(old.isNull() | is_newer, new).otherwise(old)
    return (
        _outer_join_on_key(
            stored.select(*TICKET_COLUMNS),
            fetched.select(*TICKET_COLUMNS),
            "ticket_key",
        )
        .select(latest.alias("ticket"), outcome.alias("outcome"))
        .select("ticket.*", "outcome")
    )


def merge_metrics(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert metrics, replacing all stored rows with the same hour, queue and agent.

    ``outcome`` is ``inserted``, ``replaced`` or ``untouched``. Key matching is null-safe.
    ``fetched`` must have one row per key; ``stored`` may contain duplicate keys.
    """
    columns = [*METRIC_KEY, "contacts_queued", F.struct(*METRIC_KEY).alias("key")]
    stored = stored.select(*columns)
    fetched = fetched.select(*columns)
    untouched = stored.join(fetched, "key", "left_anti").withColumn(
        "outcome", F.lit(UNTOUCHED)
    )
    stored_keys = (
        stored.select("key").distinct().withColumn("outcome", F.lit("replaced"))
    )
    upserted = fetched.join(stored_keys, "key", "left").fillna({"outcome": "inserted"})
    return untouched.unionByName(upserted).drop("key")
