"""Test subspace filter guarantees and compare vector links with all-pairs cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.llm import embedding_duplicates
from tallydesk.llm.embedding_duplicates import LinkageConfig, find_embedding_components
from tallydesk.llm.subspaces import Subspaces
from tallydesk.llm.vectors import directions
from tests.compare import assert_same_rows
from tests.llm.corpora import make_embeddings


def reference_components(rows, threshold: float) -> list[tuple]:
    valid = [
        (vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and any(vector or [])
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    adjacency = {vec_id: [] for vec_id, _, _ in rows}
    for a, unit, group_key in valid:
        adjacency[a] = [
            b
            for b, v, k in valid
            if a != b and k == group_key and unit @ v >= threshold
        ]
    components = {}
    for root in sorted(adjacency):
        queue = [root]
        for vec_id in queue:
            if vec_id not in components:
                components[vec_id] = root
                queue += adjacency[vec_id]
    return [
        (n, len(adjacency[n]), components[n], components[n] == n) for n in adjacency
    ]


def count_close_blocks(
    subspaces: Subspaces, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    differences = subspaces.rotate(a).astype(int) - subspaces.rotate(b)
    return ((differences**2).sum(axis=2) <= subspaces.budget).sum(axis=1)


@pytest.mark.parametrize("dimensions", [2, 8, 13, 64])
def test_pairs_at_threshold_are_close_in_at_least_one_block(dimensions):
    a, other = map(
        directions, np.random.default_rng(1).normal(size=(2, 20_000, dimensions))
    )
    orthogonal = directions(other - a * (a * other).sum(axis=1, keepdims=True))
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * orthogonal
    assert count_close_blocks(Subspaces(dimensions, 8, 0.93), a, b).all()


def test_false_positive_rate_is_low_with_unused_dimensions():
    vectors = np.random.default_rng(1).normal(size=(2, 20_000, 64))
    vectors[:, :, :16] = 0
    assert (
        count_close_blocks(Subspaces(64, 8, 0.93), *map(directions, vectors)).mean()
        < 0.005
    )


@pytest.mark.parametrize("axes", [1, 3, 8])
def test_close_points_are_paired_in_exactly_one_cell(axes):
    subspaces = Subspaces(64, 8, 0.93)
    points = np.random.default_rng(axes).integers(
        -700 // axes, 700 // axes, (300, axes)
    )
    assignments = list(
        zip(*(array.tolist() for array in subspaces.cells(points)), strict=True)
    )
    home_cells = [(point, cell) for point, cell, is_home in assignments if is_home]
    pair_counts = Counter(
        (min(a, b), max(a, b))
        for a, home_cell in home_cells
        for b, cell, is_home in assignments
        if cell == home_cell and (a < b or not is_home)
    )
    close_pairs = np.argwhere(
        np.triu(subspaces.within_budget(points, points), 1)
    ).tolist()
    assert len(close_pairs) > 500 and {pair_counts[a, b] for a, b in close_pairs} == {1}


@pytest.mark.parametrize(
    "linking",
    [
        LinkageConfig(),
        LinkageConfig(cell_rows=60),
        LinkageConfig(threshold=0.6, block_size=2, cell_rows=40),
    ],
    ids=["one cell", "grid", "crowded cells"],
)
def test_links_and_components_match_brute_force(spark, linking):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    vectors = (
        centres[rng.integers(0, 12, 400)] + rng.normal(0, 0.3, (400, 20))
    ).tolist()
    vectors += (centres[0] + rng.normal(0, 0.01, (150, 20))).tolist() + [
        vectors[1]
    ] * 250
    vectors += [[math.cos(n / 15), math.sin(n / 15)] for n in range(60)]
    vectors += [[1e-300, 0.0], [1e300, 1e299], [1.0] * 5000, [1.0] * 4999 + [2.0]] * 4
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 5
    ids = rng.permutation(len(vectors)).tolist()
    labels = ["a", "a", "a", "b", None]
    rows = [(n - 9, vector, labels[rng.integers(5)]) for n, vector in zip(ids, vectors)]
    actual = find_embedding_components(make_embeddings(spark, rows), linking)
    assert_same_rows(actual, reference_components(rows, linking.threshold))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_map_tiles = embedding_duplicates.map_tiles
    pair_counts = []

    def map_tiles_spy(tiles, *args):
        sizes = tiles.groupBy("tile").agg(F.count_if("left") * F.count_if("right"))
        pair_counts.extend(size for _, size in sizes.collect())
        return original_map_tiles(tiles, *args)

    monkeypatch.setattr(embedding_duplicates, "map_tiles", map_tiles_spy)
    vectors = (1 + np.random.default_rng(1).normal(0, 0.05, (5000, 16))).tolist() + [
        [-1.0] * 16
    ]
    embeddings = make_embeddings(
        spark, [(n, vector, "a") for n, vector in enumerate(vectors)]
    )
    actual = find_embedding_components(embeddings, LinkageConfig(cell_rows=1000))
    assert_same_rows(
        actual, [(n, 4999, 0, n == 0) for n in range(5000)] + [(5000, 0, 5000, True)]
    )
    assert sum(pair_counts) < 10 * len(vectors)


def test_merges_transitive_links_and_deduplicates_rows(spark):
    rows = [
        (3, [1.0, 0.0], "a"),
        (1, [3.0, 1.0], "a"),
        (2, [4.0, 3.0], "a"),
        (4, [4.0, 3.0], "b"),
    ]
    rows += [rows[0], (None, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a")]
    assert_same_rows(
        find_embedding_components(make_embeddings(spark, rows)),
        [
            (1, 3, 1, True),
            (2, 1, 1, False),
            (3, 2, 1, False),
            (4, 0, 4, True),
            (5, 2, 1, False),
        ],
    )
