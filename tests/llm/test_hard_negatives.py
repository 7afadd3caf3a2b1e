"""Tests for cover tree invariants and pruning, and for hard negative mining against brute force."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.llm.cover_tree import CoverTree
from tallydesk.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.compare import assert_same_rows
from tests.llm.corpora import make_embeddings

EVERY_TENTH_FILTER = "vec_id % 10 = 0"


def reference_negatives(rows) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 10 == 0
    ):
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        positives = [
            (vec_id, -score) for score, vec_id, same_label in scored if same_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, same_label in scored if not same_label
        ]
        for positive_id, pos_score in positives[:5]:
            in_range = [
                row
                for row in negatives
                if 30 * pos_score <= 100 * row[1] <= 90 * pos_score
            ]
            for rank, (negative_id, neg_score) in enumerate(in_range[:10], start=1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return triplets


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (60, 24)) * rng.uniform(0.5, 2, (60, 1))
    return np.floor(centres[rng.integers(0, 60, count)] + rng.normal(0, 3, (count, 24)))


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree(make_clustered_vectors(800), leaf_size=4)

    def angular_distance(a, b):
        return np.arccos(np.clip(tree.lifted[a] @ tree.lifted[b], -1, 1))

    nodes = [tree.root]
    for node in nodes:
        assert angular_distance(node.rows, node.centre).max() <= node.radius + 1e-7
        if children := node.children:
            max_radius = max(child.radius for child in children)
            assert children[0].centre == node.centre and max_radius < node.radius
            assert sorted(np.concatenate([child.rows for child in children])) == sorted(
                node.rows
            )
            assert all(
                angular_distance(a.centre, b.centre) > max_radius
                for a, b in combinations(children, 2)
            )
        nodes += children
    assert max(len(node.rows) for node in nodes if not node.children) <= 4


def test_search_prunes_nodes_above_and_below_score_range():
    vectors = make_clustered_vectors(6000)
    comparison_counts = []
    queries = vectors[:40]
    squared_norms = (queries**2).sum(axis=1, keepdims=True).astype(np.int64)

    def count_and_accept_all(query_indices, rows):
        comparison_counts.append(len(query_indices) * len(rows))
        return np.ones((len(query_indices), len(rows)), bool)

    result = CoverTree(vectors, 32).search(
        queries, squared_norms // 10, squared_norms // 8, 3, count_and_accept_all
    )
    for query, squared_norm, rows in zip(
        queries, squared_norms[:, 0], result.rows, strict=True
    ):
        scores = vectors @ query
        in_range = np.flatnonzero(
            (squared_norm // 10 <= scores) & (scores <= squared_norm // 8)
        )
        assert (
            rows[rows >= 0].tolist()
            == sorted(in_range, key=lambda row: -scores[row])[:3]
        )
    assert sum(comparison_counts) < 0.25 * len(queries) * len(vectors)


def test_score_range_is_inclusive_and_ties_break_by_lowest_id(spark):
    scores = {1: 100, 2: 91, 3: 90, 5: 30, 4: 30, 6: 29}
    rows = [(n, [score / 256], "a" if n == 1 else "b") for n, score in scores.items()]
    rows += [
        (0, [1 / 256], "a"),
        (7, [-1.0], "a"),
        (8, [-0.5], "b"),
        (9, [1e30], "a"),
        rows[2],
    ]
    assert_same_rows(
        mine_hard_negatives(make_embeddings(spark, rows), F.expr(EVERY_TENTH_FILTER)),
        [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30), (0, 1, 3, 5, 100, 30)],
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(block_rows=40, leaf_size=3)]
)
def test_mined_negatives_match_brute_force(spark, mining):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * rng.uniform(0.1, 3, (300, 1))).tolist()
    vectors += [vectors[0]] * 200 + (rng.integers(-2, 3, (100, 6)) / 256).tolist()
    # These vectors produce scores too large to represent exactly as doubles.
    vectors += rng.uniform(1e6, 4e6, (40, 2)).tolist()
    vectors += [
        None,
        [],
        [0.0] * 6,
        [None] * 6,
        [math.nan] * 6,
        [-math.inf] * 6,
        [1.0] * 5000,
    ] * 10
    rows = [
        (n - 20, vector, "aaabc"[rng.integers(5)]) for n, vector in enumerate(vectors)
    ]
    rows += [
        (None, vectors[1], "a"),
        (1000, vectors[1], None),
        (1010, vectors[1], "alone"),
    ]
    rows += [(1020, vectors[2], "pair"), (1021, vectors[2], "pair")]
    negatives_df = mine_hard_negatives(
        make_embeddings(spark, rows), F.expr(EVERY_TENTH_FILTER), mining
    )
    assert_same_rows(negatives_df, reference_negatives(rows))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [0.0], "a"), (1, [0.0], "a")]]
)
def test_returns_no_negatives_without_anchors_or_other_labels(spark, rows):
    assert (
        mine_hard_negatives(
            make_embeddings(spark, rows), F.expr(EVERY_TENTH_FILTER)
        ).collect()
        == []
    )
