"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Exact duplicates are collapsed to the document with the lowest id before any comparison. The
remaining documents are hashed into LSH buckets, which are split into *tiles* of bounded size. For
each tile, signatures are compared to find candidates, whose texts are then joined in and verified.
Tasks emit only cluster merges, so no step materializes the candidate pairs.

1. A regular bucket is a single tile. In an oversized (``crowded``) bucket, documents are compared
   only with its first document, which links a large group of near duplicates in linear time.
2. An oversized bucket may still contain several clusters. Its documents are regrouped by shared
   rare shingles (see ``prefix_filter``), which breaks up buckets caused by common boilerplate
   without losing any matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import select_texts_with_id
from tallydesk.llm.prefix_filter import (
    EPSILON,
    TILE_COLUMNS,
    build_leader_tiles,
    build_prefix_tiles,
)
from tallydesk.llm.probminhash import (
    BagOverlapIndex,
    ShingleBags,
    probability_jaccard,
    signatures,
)
from tallydesk.llm.texts import chunks
from tallydesk.operators.graphs import connected_components
from tallydesk.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_REGISTER_BYTES = 2
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is below 1 in
    100,000. A bucket is oversized if it exceeds ``crowd`` documents or one block. These limits
    bound per-document work and per-task memory without losing any matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    crowd: int = 32
    block_documents: int = 1024
    block_shingles: int = 2_000_000

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching registers for a pair to be worth verifying."""
        expected = self.registers * self.threshold
        return expected - _STANDARD_ERRORS * math.sqrt(expected * (1 - self.threshold))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        shingles = ShingleBags.of(chunk["text"], similarity.shingle_words)
        contents = (
            hashes.tobytes() + weights.tobytes() for hashes, weights in shingles.bags()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(content) for content in contents
                ],
                "shingles": np.diff(shingles.bounds),
                "signature": [
                    row.tobytes() for row in signatures(shingles, similarity.registers)
                ],
            }
        )


class _Tile:
    """Documents compared in one task: ``left`` rows, which come first, against ``right`` rows."""

    def __init__(self, rows: list[dict], similarity: SimilarityConfig) -> None:
        self.rows, self.similarity = rows, similarity
        self.classes = np.array([row["class_id"] for row in rows])
        self.right = np.array([row["right"] for row in rows])
        self.lefts = sum(row["left"] for row in rows)
        registers = np.frombuffer(b"".join(row["signature"] for row in rows), np.uint16)
        self.signatures = registers.reshape(len(rows), -1)

    def partners(self, idx: int) -> np.ndarray:
        """Return later rows in other clusters with similar signatures and no earlier band match."""
        eligible = self.right.copy()
        eligible[: self.lefts] |= self.right[idx]
        others = (
            idx
            + 1
            + np.flatnonzero(
                (eligible & (self.classes != self.classes[idx]))[idx + 1 :]
            )
        )
        if not len(others):
            return others
        matches = self.signatures[others] == self.signatures[idx]
        similar = np.flatnonzero(matches.sum(axis=1) >= self.similarity.least_agreement)
        bands = matches[similar].reshape(
            -1, self.similarity.bands, self.similarity.band_size
        )
        shares_earlier_band = bands[:, : self.rows[idx]["band"]].all(axis=2).any(axis=1)
        return others[similar[~shares_earlier_band]]

    def shortlist(self) -> list[dict]:
        """Return the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(self.rows), bool)
        for idx in range(self.lefts):
            if len(candidates := self.partners(idx)):
                is_candidate[idx] = is_candidate[candidates] = True
        return list(compress(self.rows, is_candidate))

    def merges(self) -> list[dict]:
        """Verify candidates and map each cluster ``a`` to the lowest id ``b`` it merges with."""
        original_ids = self.classes.tolist()
        cluster_ids = self.classes
        bags = [row["bag"] for row in self.rows]
        threshold = self.similarity.threshold - EPSILON
        overlap_index = BagOverlapIndex(bags)
        for idx in range(self.lefts):
            for other in overlap_index.within_reach(
                idx, self.partners(idx), threshold
            ).tolist():
                low, high = sorted((cluster_ids[idx], cluster_ids[other]))
                if (
                    low != high
                    and probability_jaccard(bags[idx], bags[other]) >= threshold
                ):
                    cluster_ids[cluster_ids == high] = low
        id_pairs = set(zip(original_ids, cluster_ids.tolist(), strict=True))
        return [{"a": old, "b": new} for old, new in id_pairs if old != new]


def _iter_tiles(rows: Iterable[dict], similarity: SimilarityConfig) -> Iterator[_Tile]:
    return (
        _Tile(list(tile), similarity) for _, tile in groupby(rows, itemgetter("tile"))
    )


def _filter_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for tile in _iter_tiles(rows, similarity):
        if candidates := tile.shortlist():
            yield pa.RecordBatch.from_pylist(candidates).select(TILE_COLUMNS)


def _verify_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_rows() -> Iterator[dict]:
        for chunk in chunks(batches):
            bags = ShingleBags.of(chunk["text"], similarity.shingle_words).bags()
            for row, bag in zip(
                chunk.drop_columns("text").to_pylist(), bags, strict=True
            ):
                yield row | {"bag": bag}

    for tile in _iter_tiles(iter_shingled_rows(), similarity):
        if merges := tile.merges():
            yield pa.RecordBatch.from_pylist(merges)


def _merges(
    tiled: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each cluster (``node``) of the tiled documents to the ``component`` it merges into."""

    def join_and_partition(rows: DataFrame, *columns: str) -> DataFrame:
        joined = rows.select(*TILE_COLUMNS).join(
            suspects.select("doc_id", *columns), "doc_id"
        )
        return joined.repartition("tile").sortWithinPartitions(
            "tile", F.desc("left"), "doc_id"
        )

    candidates = join_and_partition(tiled, "signature").mapInArrow(
        partial(_filter_candidates, similarity),
        "tile long, band long, doc_id long, class_id long, left boolean, right boolean",
    )
    edges = join_and_partition(candidates, "signature", "text").mapInArrow(
        partial(_verify_candidates, similarity), "a long, b long"
    )
    return materialize(connected_components(edges))


def _relabel_clusters(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = rows.join(merges.withColumnRenamed("node", "class_id"), "class_id", "left")
    return joined.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )


def _get_bucket_members(
    unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-document buckets. ``load`` is the block capacity each one uses."""
    band_bytes = _REGISTER_BYTES * similarity.band_size
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    min_load = math.ceil(similarity.block_shingles / similarity.block_documents)
    banded = unique_docs.select(
        "doc_id",
        F.greatest("shingles", F.lit(min_load)).alias("load"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    size = F.count("*")
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        (size > 1).alias("shared"),
        ((size > similarity.crowd) | (F.sum("load") > similarity.block_shingles)).alias(
            "crowded"
        ),
    )
    shared = materialize(buckets.filter("shared").drop("shared"))
    return materialize(banded.join(shared, "bucket")).withColumn(
        "class_id", F.col("doc_id")
    )


def _build_first_pass_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    self_join_cols = {
        "tile": F.col("bucket"),
        "left": F.lit(True),
        "right": F.lit(True),
    }
    bucket_tiles = (
        members.filter(~F.col("crowded"))
        .withColumns(self_join_cols)
        .select(*TILE_COLUMNS)
    )
    return bucket_tiles.union(
        build_leader_tiles(members.filter("crowded"), similarity.block_shingles)
    )


def _filter_multi_cluster_groups(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one cluster."""
    groups = rows.groupBy(key).agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    return rows.join(materialize(groups.filter("mixed")), key, "left_semi")


def _build_second_pass_tiles(
    unresolved: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return build_prefix_tiles(
        unresolved.join(suspects.select("doc_id", "text"), "doc_id"),
        similarity.shingle_words,
        similarity.threshold,
        similarity.crowd,
        similarity.block_shingles,
    )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the lowest id in its transitive duplicate cluster.

    Words are compared exactly, ignoring the whitespace between them. A text shorter than a shingle
    matches only texts with the same words, and all null or empty texts form one cluster. The
    threshold is inclusive. Rows with a null id are dropped, rows with the same id are treated as
    one document, and other columns are ignored. Texts of any length are compared in full, and
    empty input returns no rows.
    """
    texts = select_texts_with_id(docs)
    doc_signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, similarity),
            "doc_id long, fingerprint binary, shingles long, signature binary",
        )
    )
    unique_docs = materialize(
        doc_signatures.groupBy("fingerprint").agg(
            *(F.min(name).alias(name) for name in ("doc_id", "shingles", "signature"))
        )
    )
    members = _get_bucket_members(unique_docs, similarity)
    candidates = materialize(
        unique_docs.select("doc_id", "signature")
        .join(members.select("doc_id").distinct(), "doc_id")
        .join(texts, "doc_id")
    )
    merges = _merges(
        _build_first_pass_tiles(members, similarity), candidates, similarity
    )
    exact_clusters = unique_docs.select(
        "fingerprint", F.col("doc_id").alias("class_id")
    )
    clusters = _relabel_clusters(
        doc_signatures.join(exact_clusters, "fingerprint"), merges
    )

    multi_cluster = _filter_multi_cluster_groups(
        _relabel_clusters(members.filter("crowded"), merges), "bucket"
    )
    leader = F.min("leader").alias("leader")
    unresolved = materialize(
        multi_cluster.groupBy("doc_id", "class_id", "load").agg(leader)
    )
    if not unresolved.isEmpty():
        tiled = _build_second_pass_tiles(unresolved, candidates, similarity)
        clusters = _relabel_clusters(clusters, _merges(tiled, candidates, similarity))
    return clusters.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, preserving all columns.

    Rows are also deduplicated by id, and rows with a null id are dropped. The input is not shuffled
    if the materialized list of dropped ids is small enough for Spark to broadcast.
    """
    duplicates = find_duplicate_clusters(docs, similarity).filter(
        F.col("doc_id") != F.col("class_id")
    )
    dropped_ids = materialize(duplicates.select("doc_id"))
    retained = docs.dropna(subset="doc_id").join(dropped_ids, "doc_id", "left_anti")
    repeated_ids = materialize(
        retained.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if not repeated_ids.isEmpty():
        deduplicated = retained.join(
            repeated_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        retained = retained.join(repeated_ids, "doc_id", "left_anti").union(
            deduplicated
        )
    return retained.to(docs.schema)
