"""Exact percentiles without a full sort or shuffle of each group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.sources.scratch import materialize


def reaches_percentile(rank: Column, size: Column, pct: int) -> Column:
    """Check whether ``rank >= ceil(pct * size / 100)`` using exact integer arithmetic."""
    return rank * 100 >= size * pct


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Compute ``size`` and named nearest-rank percentiles of a non-null integer column per key.

    The first pass builds a histogram to find the buckets containing the target ranks. The second
    sorts the distinct values of only those buckets, at most ``bucket_width`` per bucket.
    """
    bucketed = df.select(
        *keys, column, F.floor(F.col(column) / bucket_width).alias("bucket")
    )
    join_key = F.struct(*keys, "bucket").alias("place")
    size = F.col("size")
    offset = F.col("below")
    count = F.col("count")

    key_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .withColumn("size", F.sum(count).over(key_window))
        .withColumn("below", F.sum(count).over(key_window.orderBy("bucket")) - count)
    )
    contains_rank = [
        reaches_percentile(offset + count, size, pct)
        & ~reaches_percentile(offset, size, pct)
        for pct in percentiles.values()
    ]
    target_buckets = histogram.filter(F.array_contains(F.array(*contains_rank), True))

    bucket_window = Window.partitionBy(*keys, "below").orderBy(column)
    ranked = (
        bucketed.select(*keys, column, join_key)
        .join(materialize(target_buckets.select(join_key, size, offset)), "place")
        .groupBy(*keys, "size", "below", column)
        .count()
        .withColumn("position", offset + F.sum(count).over(bucket_window))
    )
    conditions = {
        name: reaches_percentile(F.col("position"), size, pct)
        for name, pct in percentiles.items()
    }
    return ranked.groupBy(*keys, "size").agg(
        *(
            F.min(F.when(cond, F.col(column))).alias(name)
            for name, cond in conditions.items()
        )
    )
