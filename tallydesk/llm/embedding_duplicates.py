"""Find semantic near duplicates: same-label vectors whose cosine similarity meets a threshold.

Exact duplicates are collapsed into one weighted vector. The distinct vectors are range-joined in
each block of their rotated coordinates (see ``subspaces``), and a candidate pair is verified in the
first block that finds it. A label too large for one task is partitioned over a grid per block, with
more axes for larger labels, and an oversized cell is split into tiles. Tasks emit link counts and
merged components per vector, so no stage outputs every pair. Members of such a label's largest
near-duplicate groups (see ``cliques``) are counted as linked, and are compared only with vectors
outside their group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.arrays import counts_to_offsets
from tallydesk.llm.cliques import with_cliques
from tallydesk.llm.subspaces import Subspaces
from tallydesk.llm.tiles import map_tiles, assign_tiles
from tallydesk.llm.vectors import directions, deduplicate_vectors, to_matrix
from tallydesk.operators.graphs import connected_components
from tallydesk.sources.scratch import materialize

_CELLS_SCHEMA = "array<struct<block: long, cell: long, home: boolean>>"
# Without a grid, all blocks share a single cell, and each vector is shuffled there only once.
_ALL_BLOCKS = -1
_ELEMENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LinkageConfig:
    """The minimum cosine similarity for a link, and tuning sizes that do not affect the result."""

    threshold: float = 0.93
    block_size: int = 8
    cell_rows: int = 16_384

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError("the threshold must be a cosine")

    def subspaces(self, dimensions: int) -> Subspaces:
        """Return the subspace blocks for vectors of this dimensionality."""
        return Subspaces(dimensions, self.block_size, self.threshold)


def _to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(sizes).astype(np.int32), values)


def _assign_cells_same_shape(
    rows: pa.RecordBatch, subspaces: Subspaces, axes: int
) -> pa.RecordBatch:
    rotated = subspaces.rotate(directions(to_matrix(rows["embedding"])))
    if axes:
        point, cell, is_home = subspaces.cells(rotated[:, :, :axes].reshape(-1, axes))
        row, block = np.divmod(point, subspaces.blocks)
    else:
        row = np.arange(len(rows))
        block, cell, is_home = (
            np.full(len(rows), value) for value in (_ALL_BLOCKS, 0, True)
        )
    cells = pa.StructArray.from_arrays(
        [block, cell, is_home], ["block", "cell", "home"]
    )
    widths = np.full(len(rows), rotated[0].size)
    with_rotated = rows.append_column(
        "rotated", _to_list_array(widths, rotated.ravel())
    )
    return with_rotated.append_column("cells", _to_list_array(np.bincount(row), cells))


def _assign_cells(
    linking: LinkageConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.column_stack(
            [pc.list_value_length(batch["embedding"]), batch["axes"]]
        )
        for dimensions, axes in np.unique(shapes, axis=0).tolist():
            group = batch.filter((shapes == (dimensions, axes)).all(axis=1))
            step = max(1, _ELEMENTS_PER_BATCH // dimensions)
            for offset in range(0, len(group), step):
                yield _assign_cells_same_shape(
                    group[offset : offset + step], linking.subspaces(dimensions), axes
                )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union rows ``a`` and ``b``, updating ``roots`` in place to each component's minimum row."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _iter_candidate_pairs(
    tile: pa.Table, subspaces: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left rows, right rows and a mask of pairs close in this block but no earlier one."""
    rotated = to_matrix(tile["rotated"], np.float32).reshape(
        len(tile), subspaces.blocks, -1
    )
    by_block = np.ascontiguousarray(rotated.swapaxes(0, 1))
    left, right, home = (np.asarray(tile[name]) for name in ("left", "right", "home"))
    tile_block = tile["block"][0].as_py()
    for block in range(subspaces.blocks) if tile_block == _ALL_BLOCKS else [tile_block]:
        # A pair of rows that share this home cell appears twice, once in each order.
        for is_home in (True, False):
            sides = np.flatnonzero(left), np.flatnonzero(right & (home == is_home))
            for left_rows, right_rows, is_close in subspaces.range_join(
                by_block[block], *sides, is_home
            ):
                for earlier in by_block[:block]:
                    if not (has_candidates := is_close.any(axis=0)).any():
                        break
                    right_rows = right_rows[has_candidates]
                    is_close = is_close[:, has_candidates]
                    is_close &= ~subspaces.within_budget(
                        earlier[left_rows], earlier[right_rows]
                    )
                if is_close.any():
                    yield left_rows, right_rows, is_close


def _link_tile(linking: LinkageConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = np.asarray(tile["vec_id"])
    copies = np.asarray(tile["copies"])
    unit_vectors = directions(to_matrix(tile["embedding"]))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left_rows, right_rows, is_close in _iter_candidate_pairs(
        tile, linking.subspaces(unit_vectors.shape[1])
    ):
        a, b = np.nonzero(
            is_close
            & (
                unit_vectors[left_rows] @ unit_vectors[right_rows].T
                >= linking.threshold
            )
        )
        a, b = left_rows[a], right_rows[b]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        _merge_components(roots, a, b)
    return pa.table({"a": ids, "b": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _with_cells(distinct_vectors: DataFrame, linking: LinkageConfig) -> DataFrame:
    """Add ``rotated`` coordinates and ``cells``, dropping any ``kind`` with only one vector."""
    required_axes = F.ceil(F.log2(F.count("*") / linking.cell_rows))
    axes = F.least(F.greatest(required_axes, F.lit(0)), F.lit(linking.block_size))
    grids = distinct_vectors.groupBy("kind").agg(
        F.when(F.count("*") > 1, axes).alias("axes")
    )
    with_axes = distinct_vectors.drop("fingerprint").join(
        materialize(grids.dropna()), "kind"
    )
    rows = with_cliques(with_axes, F.col("axes") > 0, linking.threshold)
    new_columns = {
        "rotated": F.lit(None).cast("array<short>"),
        "cells": F.lit(None).cast(_CELLS_SCHEMA),
    }
    return materialize(
        rows.mapInArrow(
            partial(_assign_cells, linking), rows.withColumns(new_columns).schema
        )
    )


def _build_tiles(assigned: DataFrame, linking: LinkageConfig) -> DataFrame:
    """Tile each cell, pairing home vectors from each clique, or none, with vectors outside it."""
    host, clique = F.col("host"), F.col("clique")
    sides = (
        assigned.select("*", F.inline("cells"))
        .withColumn("host", F.explode(F.sequence(F.lit(0), "cliques")))
        .select(
            *("vec_id", "copies", "embedding", "rotated", "block", "home"),
            F.struct("kind", "block", "cell", host).alias("group"),
            (F.col("home") & (clique == host)).alias("left"),
            ((clique != host) | (host == 0)).alias("right"),
        )
    )
    return assign_tiles(sides, "vec_id", linking.cell_rows)


def _find_links(distinct_vectors: DataFrame, linking: LinkageConfig) -> DataFrame:
    """Return each linked ``a``, its ``links`` and minimum reachable id ``b`` per tile or clique."""
    assigned = _with_cells(distinct_vectors, linking)
    tiles = _build_tiles(assigned, linking)
    tile_links = map_tiles(
        tiles, partial(_link_tile, linking), "a long, b long, links long"
    )
    members = assigned.filter(F.col("clique") > 0)
    keys = ["kind", "clique"]
    cliques = members.groupBy(*keys).agg(
        F.min("vec_id").alias("b"), F.sum("copies").alias("all")
    )
    with_totals = members.join(materialize(cliques), keys)
    return tile_links.union(
        with_totals.select("vec_id", "b", F.col("all") - F.col("copies"))
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the vector is unlinkable."""
    is_linkable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("low", "high")
    )
    return F.when(is_linkable, F.struct(*hashes))


def find_embedding_components(
    embeddings: DataFrame, linking: LinkageConfig = LinkageConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the minimum reachable id) and ``kept`` per ``vec_id``.

    Two vectors are linked if they have the same label and dimensionality, and their cosine
    similarity in double precision is at least the threshold. No link is missed. A vector has no
    links if it or its label is null, if it is empty or zero, or if an element is null or not
    finite. Rows with a null id are dropped, and duplicate ids resolve to the greatest row. Other
    columns are ignored, and empty input returns no rows.
    """
    rows = materialize(
        deduplicate_vectors(embeddings).withColumn("fingerprint", _fingerprint())
    )
    distinct_vectors = materialize(
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy(
            "fingerprint",
            F.struct("label", F.size("embedding").alias("size")).alias("kind"),
        )
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    links = materialize(_find_links(distinct_vectors, linking))
    link_counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = (
        distinct_vectors.select("fingerprint", "copies", F.col("vec_id").alias("node"))
        .join(link_counts, "node", "left")
        .join(connected_components(links.select("a", "b")), "node", "left")
    )
    component_id = F.coalesce("component", "node", "vec_id")
    # Give each unlinkable row a unique join key to avoid skew on null fingerprints.
    fallback_key = F.struct(F.col("vec_id").alias("low"), F.col("vec_id").alias("high"))
    keyed = rows.select(
        "vec_id", F.coalesce("fingerprint", fallback_key).alias("fingerprint")
    )
    return keyed.join(components, "fingerprint", "left").select(
        "vec_id",
        F.zeroifnull(F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
