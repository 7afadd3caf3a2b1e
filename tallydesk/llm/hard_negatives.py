"""Hard negative mining for contrastive training from labelled embeddings.

A useful negative scores high against its anchor, but clearly below the positive: a candidate that
scores any closer is more likely a mislabelled positive. Vectors are quantized first, so scores are
integers and ties do not depend on summation order.

Anchors and candidates are compared block by block. Each task searches a cover tree over its
candidates and emits only the top k per score window. The search runs twice: first for positives,
then for negatives within the windows derived from the positive scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.cover_tree import CoverTree
from tallydesk.llm.tiles import map_tiles, assign_tiles
from tallydesk.llm.vectors import deduplicate_vectors, to_matrix
from tallydesk.operators.picking import top_n_per_key
from tallydesk.sources.scratch import materialize

_SEARCH_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
_MAX_SCORE = 2**63 - 1
_ANCHORS_PER_BATCH = 512


@dataclass(frozen=True)
class MiningConfig:
    """Result counts and the score window for negatives, as percentages of the positive score.

    Each component ``x`` is quantized to ``floor(scale * x)``. ``block_rows`` and ``leaf_size``
    bound per-task memory and do not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_rows: int = 8192
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "percentages must satisfy 0 <= low_percent <= high_percent <= 100"
            )


def _search_tile(
    mining: MiningConfig, count: int, same_label: bool, tile: pa.Table
) -> pa.Table:
    (batch,) = tile.sort_by("vec_id").combine_chunks().to_batches()
    ids = batch["vec_id"].to_numpy()
    labels = batch["label"].dictionary_encode().indices.to_numpy()
    vectors = np.floor(to_matrix(batch["embedding"]) * mining.scale)
    anchors = np.flatnonzero(batch["left"])
    candidates = np.flatnonzero(batch["right"])
    tree = CoverTree(vectors[candidates], mining.leaf_size)

    def search_batch(anchor_batch: np.ndarray) -> pa.Table:
        def is_eligible(query_idx: np.ndarray, leaf_rows: np.ndarray) -> np.ndarray:
            anchor = anchor_batch[query_idx, None]
            candidate = candidates[leaf_rows]
            label_mask = (labels[anchor] == labels[candidate]) == same_label
            return label_mask & (ids[anchor] != ids[candidate])

        window_lists = batch["windows"].take(anchor_batch)
        windows = window_lists.flatten()
        sizes = pc.list_value_length(window_lists).to_numpy()
        # Pad with empty windows so that every anchor has the same number.
        is_valid = np.arange(sizes.max()) < sizes[:, None]
        low = np.ones(is_valid.shape, np.int64)
        high = np.zeros(is_valid.shape, np.int64)
        low[is_valid], high[is_valid] = windows.field("low"), windows.field("high")
        ranking = tree.search(vectors[anchor_batch], low, high, count, is_eligible)
        window_idx, rank_idx = np.nonzero(ranking.rows >= 0)
        matched_windows = windows.take(is_valid.cumsum()[window_idx] - 1)
        return pa.table(
            {
                "anchor_id": ids[anchor_batch[window_idx // is_valid.shape[1]]],
                "positive_id": matched_windows.field("positive_id"),
                "positive_score": matched_windows.field("positive_score"),
                "vec_id": ids[candidates[ranking.rows[window_idx, rank_idx]]],
                "score": ranking.scores[window_idx, rank_idx],
            }
        )

    split_points = range(_ANCHORS_PER_BATCH, len(anchors), _ANCHORS_PER_BATCH)
    return pa.concat_tables(map(search_batch, np.split(anchors, split_points)))


def _find_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    mining: MiningConfig,
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``count`` candidates, with ``rank``, in each of an anchor's ``windows``."""
    combined = anchors.unionByName(candidates, allowMissingColumns=True).withColumns(
        {
            "group": F.size("embedding"),
            "left": F.col("windows").isNotNull(),
            "right": F.col("windows").isNull(),
        }
    )
    tiles = assign_tiles(combined, "vec_id", mining.block_rows)
    matches = map_tiles(
        tiles, partial(_search_tile, mining, count, same_label), _SEARCH_RESULT_SCHEMA
    )
    order_by = [F.desc("score"), "vec_id"]
    return top_n_per_key(matches, ["anchor_id", "positive_id"], order_by, count, "rank")


def _build_score_window(*values: Column | int | None) -> Column:
    names = ("positive_id", "positive_score", "low", "high")
    return F.struct(
        *(F.lit(x).cast("long").alias(name) for name, x in zip(names, values))
    )


def _filter_valid_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    squared_norm_bound = F.aggregate(
        "embedding",
        F.lit(0.0),
        lambda acc, x: acc + F.pow(F.abs(x.cast("double")) * scale + 1, 2),
    )
    fits_int64 = squared_norm_bound < float(_MAX_SCORE)
    return deduplicate_vectors(
        embeddings.filter(F.col("label").isNotNull() & fits_int64)
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets with their ``rank`` and scores.

    ``is_anchor`` is a predicate on ``vec_id``, ``label`` and ``embedding``. Candidates are scored
    by inner product with the anchor and ranked by descending score, then ascending id. Positives
    are the top rows with the anchor's label, excluding the anchor itself. Negatives are the top
    rows with a different label within a positive's score window, bounds inclusive. A positive that
    scores below zero has no negatives.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its score with itself would overflow 64 bits. Vectors of different dimensions are
    not compared, and empty vectors score 0. Rows are deduplicated by id, keeping the greatest.
    Other columns are ignored, and empty input returns no rows.
    """
    vectors = materialize(_filter_valid_embeddings(embeddings, mining.scale))
    anchors = vectors.filter(is_anchor)
    unbounded = anchors.withColumn(
        "windows", F.array(_build_score_window(None, None, -_MAX_SCORE, _MAX_SCORE))
    )
    positives = _find_top_k(
        unbounded, vectors, mining, mining.positives, same_label=True
    )

    one_percent = F.col("score").cast("decimal(19,0)") / 100
    bounds = F.ceil(one_percent * mining.low_percent), F.floor(
        one_percent * mining.high_percent
    )
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(
            _build_score_window(F.col("vec_id"), F.col("score"), *bounds)
        ).alias("windows")
    )
    bounded = materialize(anchors.join(windows, "vec_id"))
    return _find_top_k(
        bounded, vectors, mining, mining.negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
