"""Cluster organizations by their mix of support channels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallydesk.functions.measures import all_not_null
from tallydesk.operators.tickets import filter_by_channels
from tallydesk.sources.scratch import materialize

SHARES = {
    "Email": "email_share",
    "Portal": "portal_share",
    "Live Chat": "chat_share",
    "Phone": "phone_share",
}

Centre = tuple[float, ...]

_SPLIT_EPSILON = 1e-4


def channel_mix(tickets: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Compute each channel's share of tickets for organizations with at least ``min_tickets``."""
    shares = (
        (F.count_if(F.col("channel") == channel) / F.count("*")).alias(name)
        for channel, name in SHARES.items()
    )
    return (
        filter_by_channels(tickets, list(SHARES))
        .filter(all_not_null("organization"))
        .groupBy("organization")
        .agg(F.count("*").alias("n_tickets"), *shares)
        .filter(F.col("n_tickets") >= min_tickets)
    )


def _nearest_centre(centroids: list[Centre]) -> Column:
    def squared_distance(centroid: Centre) -> str:
        terms = zip(SHARES.values(), centroid, strict=True)
        return " + ".join(f"pow({share} - {value!r}D, 2)" for share, value in terms)

    distances = F.array(*(F.expr(squared_distance(centroid)) for centroid in centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _collect_segment_stats(mix: DataFrame, centroids: list[Centre]) -> list[Row]:
    """Collect each share's ``mean`` and sum of squared errors (``spread``) by non-empty segment."""
    # Decimal sums are independent of row order, which keeps borderline assignments deterministic.
    shares = [F.col(share).cast("decimal(7,6)") for share in SHARES.values()]
    means = [F.avg(share).cast("double") for share in shares]
    sse = [
        F.sum(share * share).cast("double") - F.count("*") * mean * mean
        for share, mean in zip(shares, means, strict=True)
    ]
    stats = mix.groupBy(_nearest_centre(centroids).alias("segment")).agg(
        F.array(*means).alias("mean"), F.array(*sse).alias("spread")
    )
    return sorted(stats.collect())


def _split_widest_segment(segments: list[Row]) -> list[Centre]:
    """Return the centroids, bisecting the highest-SSE segment along its highest-variance axis."""
    widest = max(segments, key=lambda segment: sum(segment.spread))
    axis = widest.spread.index(max(widest.spread))
    split_centroids = [
        tuple(mean + offset * (dim == axis) for dim, mean in enumerate(widest.mean))
        for offset in (-_SPLIT_EPSILON, _SPLIT_EPSILON)
    ]
    return [
        tuple(segment.mean) for segment in segments if segment is not widest
    ] + split_centroids


def segment_organizations(
    mix: DataFrame, k: int = 4, max_iterations: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``channel_mix``.

    Start with one segment and split the one with the highest sum of squared errors whenever fewer
    than ``k`` are non-empty. There is no random initialization, so the result is deterministic.
    """
    mix = materialize(mix)
    centroids = [(0.0,) * len(SHARES)]
    for _ in range(max_iterations):
        segments = _collect_segment_stats(mix, centroids)
        if len(segments) < k and any(
            sum(segment.spread) > _SPLIT_EPSILON for segment in segments
        ):
            centroids = _split_widest_segment(segments)
            continue
        shifts = [
            math.dist(segment.mean, centroids[segment.segment]) for segment in segments
        ]
        centroids = [tuple(segment.mean) for segment in segments] or centroids
        if max(shifts, default=0) <= tolerance:
            break
    return mix.withColumn("segment", _nearest_centre(centroids))
