"""Mergeable quantile sketches with a relative error bound, stored as DataFrame rows.

A sketch counts values in buckets whose boundaries grow geometrically (DDSketch; Masson, Rim and
Lee, 2019). Sketches merge by adding counts, so the result does not depend on partitioning or order,
and the size of a sketch depends only on the range of its values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build ``bucket`` and ``count`` rows per key for a non-negative column, skipping nulls."""
    value = F.col(column)
    bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR)))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def blend_with_parents(
    sketches: DataFrame, parents: DataFrame, weight: float
) -> DataFrame:
    """Add each sketch's parent to it as a prior, scaled to a total count of ``weight``.

    Parent keys are a subset of the child keys. A sketch of ``n`` values contributes a fraction
    ``n / (n + weight)`` of the blended distribution. Counts become decimals to keep sums exact.
    """
    keys, parent_keys = (
        df.drop("bucket", "count").columns for df in (sketches, parents)
    )
    bucket_fraction = F.col("count").cast("double") / F.sum("count").over(
        Window.partitionBy(*parent_keys)
    )
    scaled_parents = parents.select(
        F.struct(*parent_keys).alias("parent"),
        "bucket",
        (weight * bucket_fraction).cast("decimal(20,9)").alias("count"),
    )
    priors = (
        sketches.select(*keys)
        .distinct()
        .join(scaled_parents, F.struct(*parent_keys) == F.col("parent"))
    )
    return sketches.unionByName(priors.drop("parent"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **levels: float
) -> DataFrame:
    """Merge the sketches per key and return the total ``count`` and the named quantiles."""
    key_window = Window.partitionBy(*keys)
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "reached": F.sum("count").over(
                key_window.orderBy(F.asc_nulls_first("bucket"))
            ),
            "total": F.sum("count").over(key_window),
        }
    )
    value = F.coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(F.when(F.col("reached") >= level * F.col("total"), value)).alias(name)
            for name, level in levels.items()
        ),
    )
