"""Impute missing ticket intake channels with naive Bayes.

The model is a table of counts that is joined to the tickets. It therefore scales to any number of
organizations, which are the most predictive feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import KNOWN_CHANNELS, TIMEZONE
from tallydesk.functions.clock import elapsed_hours, local_hour
from tallydesk.operators.tickets import filter_by_channels
from tallydesk.sources.scratch import materialize

# Pseudo-count for each feature value, split across channels in proportion to their priors.
SMOOTHING = 5.0
MAX_BROADCAST_ROWS = 100_000


def _feature_columns(zone: str) -> dict[str, Column]:
    hours = F.abs(elapsed_hours("created", "resolved"))
    return {
        "organization": F.col("organization"),
        "component": F.col("component"),
        "hour": local_hour("created", zone).cast("string"),
        "duration": F.floor(F.log2(hours + 1)).cast("string"),
    }


def fit_channel_model(
    tickets: DataFrame, channels: Sequence[str] = KNOWN_CHANNELS, zone: str = TIMEZONE
) -> DataFrame:
    """Compute an array of per-channel ticket counts for each feature (``clue``) and ``value``."""
    features = {**_feature_columns(zone), "overall": F.lit("")}
    channel_counts = F.array(
        *(F.count_if(F.col("channel") == channel) for channel in channels)
    )
    return (
        filter_by_channels(tickets, channels)
        .select("channel", *(value.alias(name) for name, value in features.items()))
        .unpivot("channel", list(features), "clue", "value")
        .groupBy("clue", "value")
        .agg(channel_counts.alias("counts"))
    )


def predict_channels(
    model: DataFrame,
    tickets: DataFrame,
    channels: Sequence[str] = KNOWN_CHANNELS,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Add the most likely channel as ``guess``. Null and unseen feature values are ignored.

    Only the organization feature grows in cardinality with the data. The others are materialized
    separately so that they can be broadcast and the tickets are shuffled at most once.
    """
    model = materialize(model)
    low_cardinality = materialize(model.filter(F.col("clue") != "organization"))
    can_broadcast = low_cardinality.count() <= MAX_BROADCAST_ROWS
    overall = low_cardinality.filter(F.col("clue") == "overall").first()
    totals = [
        count + 1 for count in (overall["counts"] if overall else [0] * len(channels))
    ]
    priors = [total / sum(totals) for total in totals]

    scored = tickets
    scores = [F.log(F.lit(prior)) for prior in priors]
    for name, value in _feature_columns(zone).items():
        source = (
            F.broadcast(low_cardinality)
            if can_broadcast and name != "organization"
            else model
        )
        lookup = source.filter(F.col("clue") == name).select("value", "counts")
        lookup = lookup.toDF(f"_{name}", f"_{name}_counts")
        scored = scored.join(lookup, value == F.col(f"_{name}"), "left")
        for index, prior in enumerate(priors):
            observed = F.coalesce(F.get(f"_{name}_counts", index), F.lit(0))
            scores[index] += F.log1p(observed / (SMOOTHING * prior))

    candidates = (
        F.struct(score.alias("score"), F.lit(channel).alias("channel"))
        for score, channel in zip(scores, channels, strict=True)
    )
    return scored.select(
        *tickets.columns, F.array_max(F.array(*candidates))["channel"].alias("guess")
    )
