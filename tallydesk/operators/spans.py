"""Sessionization that never sorts a key's raw events in one task.

Events less than one gap apart always share a session, so they are pre-aggregated into one span
per gap-wide time bucket. Window partition size is then bounded by the time range, regardless of
the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.clock import elapsed_micros, floor_time, to_micros


def bucket_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Aggregate events into ``span_start``, ``span_end`` and ``measures`` per key and bucket."""
    return (
        events.groupBy(*keys, floor_time(time_col, gap).alias("_bucket"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *measures,
        )
        .drop("_bucket")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge spans per key that overlap or are at most ``gap`` apart, aggregating ``measures``."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_breaks", elapsed_micros(prev_max_end, "span_start") > to_micros(gap)
        )
        .withColumn("_session", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *measures,
        )
        .drop("_session")
    )
