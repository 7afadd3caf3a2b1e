"""An exact prefix filter on weighted shingles, for documents that LSH banding cannot separate.

Shingles are sorted in one global order, rarest first. A shingle's *slack* is the document's weight
before it divided by the remaining weight, including its own. Two documents share nothing before
their first common shingle, so similarity ``t`` requires their slacks at that shingle to sum to at
most ``1 / t - 1``. Only documents that share such a shingle are compared. Pages that differ in a
sixth of their words share none, regardless of how many use the same template.

A shingle's *posting list* holds the documents that may form a candidate pair on it. Short lists are
expanded into pairs. Long lists come from clusters of similar texts and are mostly redundant, so
overlapping ones are merged and compared block by block.

The input documents share most of their shingles. They are therefore pre-aggregated in *bundles* of
bounded size, which shuffle one row per distinct shingle rather than one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.arrays import counts_to_offsets, is_run_start, run_start_indices
from tallydesk.llm.probminhash import ShingleBags
from tallydesk.llm.texts import chunks
from tallydesk.llm.tiles import assign_tiles
from tallydesk.operators.graphs import connected_components
from tallydesk.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

EPSILON = 1e-9
# Two documents in a tile are not compared if they also collide in a band before its ``band``.
TILE_COLUMNS = ("tile", "band", "doc_id", "class_id", "left", "right")

_BUNDLE_BYTES = 1 << 20
_MEMBER_FIELDS = "doc_id: long, class_id: long, load: long"
_SHINGLE_STATS_FIELDS = "shingle: long, size: long, low: long, high: long"
_BUNDLE_SCHEMA = f"bundle: long, docs: array<struct<{_MEMBER_FIELDS}, text: string>>, counts: array<struct<{_SHINGLE_STATS_FIELDS}>>"
_POSTINGS_SCHEMA = f"bundle: long, {_SHINGLE_STATS_FIELDS}, entries: array<struct<{_MEMBER_FIELDS}, slack: double>>"


def _build_tiles(sides: DataFrame, capacity: int) -> DataFrame:
    tiles = assign_tiles(
        materialize(sides), "doc_id", capacity, F.least("load", F.lit(capacity))
    )
    return tiles.withColumn("band", F.lit(0)).select(*TILE_COLUMNS)


def build_leader_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that pair each ``leader``, itself a group member, once with every other member."""
    is_leader = F.col("doc_id") == F.col("group")
    distinct_members = members.select(
        F.col("leader").alias("group"), "doc_id", "class_id", "load"
    ).distinct()
    return _build_tiles(
        distinct_members.withColumns({"left": is_leader, "right": ~is_leader}), capacity
    )


def _group_by_shingle(
    shingles: np.ndarray, class_ids: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the indices that sort by shingle, and each shingle's count and min and max class ID."""
    order = np.argsort(shingles)
    group_starts = np.flatnonzero(is_run_start(shingles[order]))
    return order, pa.record_batch(
        {
            "shingle": shingles[order[group_starts]],
            "size": np.diff(group_starts, append=len(order)),
            "low": np.minimum.reduceat(class_ids[order], group_starts),
            "high": np.maximum.reduceat(class_ids[order], group_starts),
        }
    )


def _occurrences(
    docs: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = ShingleBags.of(docs["text"], width)
    doc_idx = np.repeat(np.arange(len(docs)), np.diff(shingles.bounds))
    return doc_idx, shingles.hashes.view(np.int64), shingles.weights


def _bundle_documents(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for docs in chunks(batches, _BUNDLE_BYTES):
        doc_idx, shingles, _ = _occurrences(docs, width)
        _, counts = _group_by_shingle(shingles, docs["class_id"].to_numpy()[doc_idx])
        list_columns = (
            pa.ListArray.from_arrays([0, len(x)], x.to_struct_array())
            for x in (docs, counts)
        )
        yield pa.record_batch(
            [docs["doc_id"][:1], *list_columns], ["bundle", "docs", "counts"]
        )


def _extract_prefix_postings(
    width: int, budget: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each bundle's partial posting lists, given its cross-class shingle ``frequencies``."""
    for bundle in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        docs = pa.RecordBatch.from_struct_array(bundle["docs"].flatten())
        cross_class_shingles, frequencies = map(
            np.asarray, bundle["frequencies"].flatten().flatten()
        )
        doc_idx, shingles, weights = _occurrences(docs, width)
        doc_weights = np.bincount(doc_idx, weights)
        lookup_idx = np.searchsorted(cross_class_shingles[:-1], shingles)
        desc_order = np.lexsort((shingles, -frequencies[lookup_idx], doc_idx))
        desc_order = desc_order[
            (cross_class_shingles[lookup_idx] == shingles)[desc_order]
        ]
        doc_idx, shingles = doc_idx[desc_order], shingles[desc_order]
        cum_weights = counts_to_offsets(weights[desc_order])
        slack = (
            doc_weights[doc_idx]
            / (cum_weights[1:] - cum_weights[run_start_indices(is_run_start(doc_idx))])
            - 1
        )

        doc_idx, shingles, slack = (
            column[slack <= budget] for column in (doc_idx, shingles, slack)
        )
        order, postings = _group_by_shingle(
            shingles, docs["class_id"].to_numpy()[doc_idx]
        )
        members = docs.drop_columns("text").take(doc_idx[order])
        entries = members.append_column(
            "slack", pa.array(slack[order])
        ).to_struct_array()
        offsets = counts_to_offsets(postings["size"].to_numpy()).astype(np.int32)
        postings = postings.append_column(
            "entries", pa.ListArray.from_arrays(offsets, entries)
        )
        yield postings.add_column(
            0, "bundle", pa.repeat(bundle["bundle"][0], len(postings))
        )


def _build_posting_lists(texts: DataFrame, width: int, budget: float) -> DataFrame:
    """Return ``entries`` per bundle and shingle, with the full list's ``size`` and ``first`` class."""
    colocated = texts.hint("rebalance", "leader").sortWithinPartitions(
        "leader", "class_id"
    )
    docs = colocated.select("doc_id", "class_id", "load", "text")
    bundles = materialize(
        docs.mapInArrow(partial(_bundle_documents, width), _BUNDLE_SCHEMA)
    )
    shingle_aggs = [
        F.sum("size").alias("size"),
        (F.min("low") < F.max("high")).alias("mixed"),
    ]

    counts = bundles.select("bundle", F.inline("counts"))
    # A shingle found in only one class yields no new pairs. It sorts first and needs no posting list.
    cross_class_shingles = materialize(
        counts.groupBy("shingle").agg(*shingle_aggs).filter("mixed")
    )
    frequencies = F.sort_array(F.collect_list(F.struct("shingle", "size"))).alias(
        "frequencies"
    )
    bundle_frequencies = (
        counts.drop("size")
        .join(cross_class_shingles, "shingle")
        .groupBy("bundle")
        .agg(frequencies)
    )
    enriched = bundles.drop("counts").join(bundle_frequencies, "bundle")
    postings = materialize(
        enriched.mapInArrow(
            partial(_extract_prefix_postings, width, budget), _POSTINGS_SCHEMA
        )
    )

    min_slack = F.min(F.array_min("entries.slack")).alias("least")
    posting_stats = postings.groupBy("shingle").agg(
        *shingle_aggs, min_slack, F.min("low").alias("first")
    )
    candidate_shingles = materialize(
        posting_stats.filter(F.col("mixed") & (F.col("least") <= budget / 2))
    )
    eligible_entries = F.filter(
        "entries", lambda entry: entry["slack"] + F.col("least") <= budget
    )
    candidate_postings = postings.drop("size").join(candidate_shingles, "shingle")
    return candidate_postings.select(
        "bundle", "shingle", "size", "first", eligible_entries.alias("entries")
    )


def _build_pair_tiles(postings: DataFrame, budget: float, capacity: int) -> DataFrame:
    def explode_entries(alias: str) -> DataFrame:
        return postings.select("shingle", F.explode("entries").alias(alias))

    is_candidate = (F.col("a.class_id") < F.col("b.class_id")) & (
        F.col("a.slack") + F.col("b.slack") <= budget
    )
    pairs = (
        explode_entries("a").join(explode_entries("b"), "shingle").filter(is_candidate)
    )
    members = pairs.select(
        F.col("b.doc_id").alias("leader"), F.inline(F.array("a", "b"))
    )
    return build_leader_tiles(members, capacity)


def _tiles_across_blocks(
    postings: DataFrame, texts: DataFrame, budget: float, capacity: int
) -> DataFrame:
    """Merge overlapping posting lists and build tiles for block-wise comparison.

    A pair needs a *core* member (slack at most half the budget) and one outside the largest class.
    """

    def collect_doc_ids(entries: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(entries["doc_id"])))

    edges = postings.select(
        F.explode(F.array_distinct("entries.class_id")), "first"
    ).toDF("a", "b")
    components = connected_components(edges).toDF("class_id", "family")
    core_entries = F.filter("entries", lambda entry: entry["slack"] <= budget / 2)
    members = materialize(
        postings.groupBy("bundle")
        .agg(
            collect_doc_ids(F.col("entries")).alias("listed"),
            collect_doc_ids(core_entries).alias("cores"),
        )
        .select(F.explode("listed").alias("doc_id"), "cores")
        .select("doc_id", F.array_contains("cores", F.col("doc_id")).alias("core"))
        .join(texts.select("doc_id", "class_id", "load"), "doc_id")
        .join(components, "class_id")
    )
    class_sizes = members.groupBy("family", "class_id").count()
    largest_class = F.max(F.struct("count", "class_id"))["class_id"].alias("largest")
    is_core = F.col("core")
    in_largest = F.col("class_id") == F.col("largest")

    def build_group(group_idx: int, left: Column, right: Column) -> Column:
        group = F.xxhash64("family", F.lit(group_idx))
        return F.struct(group.alias("group"), left.alias("left"), right.alias("right"))

    groups = build_group(0, is_core & ~in_largest, F.lit(True)), build_group(
        1, ~is_core & ~in_largest, is_core & in_largest
    )
    sides = members.join(
        materialize(class_sizes.groupBy("family").agg(largest_class)), "family"
    ).select("doc_id", "class_id", "load", F.inline(F.array(*groups)))
    return _build_tiles(sides, capacity)


def build_prefix_tiles(
    texts: DataFrame, shingle_words: int, threshold: float, crowd: int, capacity: int
) -> DataFrame:
    """Build tiles covering every cross-class document pair whose similarity can reach ``threshold``.

    ``texts`` must also have each document's ``class_id`` and ``load``, and a ``leader`` that similar
    documents tend to share. Posting lists with more than ``crowd`` documents are compared block-wise.
    """
    budget = 1 / threshold - 1 + 2 * EPSILON
    postings = materialize(_build_posting_lists(texts, shingle_words, budget))
    is_short = F.col("size") <= crowd
    tiles = _build_pair_tiles(postings.filter(is_short), budget, capacity)
    if postings.filter(~is_short).isEmpty():
        return tiles
    return tiles.union(
        _tiles_across_blocks(postings.filter(~is_short), texts, budget, capacity)
    )
