"""Exact maximum inner product search within score windows, using a cover tree.

An extra coordinate lifts all vectors onto a sphere (Bachrach et al., 2014), where the inner product
depends only on the angle. A cover tree over these angles (Beygelzimer, Kakade and Langford, 2006)
then gives lower and upper bounds on a node's inner products from its centre and covering radius.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from tallydesk.llm.arrays import is_run_start, run_start_indices
from tallydesk.llm.vectors import directions

# Returns a mask of eligible pairs, with one row per query and one column per vector.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Level i has a covering radius of BASE ** i. Angles vary little in high dimensions, so the usual
# base of 2 would split one node into single vectors in one step.
BASE = 1.1
# Exceeds the rounding error of any angle or cosine.
_ANGLE_TOLERANCE = 1e-5


@dataclass
class Node:
    """A tree node whose ``rows`` lie within the angle ``radius`` of the row ``centre``."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


class TopKResults:
    """The running top-k ``rows`` and ``scores`` per window; row -1 marks an empty slot."""

    def __init__(self, low: np.ndarray, k: int) -> None:
        # Minimum candidate score: the window's lower bound, then the k-th score once it is full.
        self.floor = low.copy()
        self.rows = np.full((low.size, k), -1)
        self.scores = np.zeros((low.size, k), np.int64)

    def add(self, window: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Merge candidates into each window's top k, breaking ties by the lower row index."""
        affected = np.unique(window)
        affected_idx, rank = np.nonzero(self.rows[affected] >= 0)
        occupied = affected[affected_idx], rank
        window = np.concatenate([window, occupied[0]])
        row = np.concatenate([row, self.rows[occupied]])
        score = np.concatenate([score, self.scores[occupied]])
        order = np.lexsort((row, -score, window))
        rank = np.arange(len(order)) - run_start_indices(is_run_start(window[order]))
        in_top_k = rank < self.rows.shape[1]
        order, rank = order[in_top_k], rank[in_top_k]
        self.rows[window[order], rank] = row[order]
        self.scores[window[order], rank] = score[order]
        full_windows = affected[self.rows[affected, -1] >= 0]
        self.floor.flat[full_windows] = self.scores[full_windows, -1]


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


class CoverTree:
    """A cover tree over one or more integer vectors whose inner products fit in 64 bits.

    A node's children cover it at the highest level at which its own centre cannot. The first child
    shares the node's centre, and child centres are separated by more than that level's radius.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int) -> None:
        self._vectors = vectors
        self._leaf_size = leaf_size
        sq_norms = (vectors**2).sum(axis=1)
        max_sq_norm = sq_norms.max(initial=1)
        self._longest = math.sqrt(max_sq_norm)
        self.lifted = directions(
            np.column_stack([vectors, np.sqrt(max_sq_norm - sq_norms)])
        )
        self.root = self._node(
            0, np.arange(len(vectors)), _pairwise_angles(self.lifted, self.lifted[0])
        )

    def _node(self, centre: int, rows: np.ndarray, angles: np.ndarray) -> Node:
        node = Node(centre, angles.max(), rows)
        if len(rows) <= self._leaf_size or node.radius <= _ANGLE_TOLERANCE:
            return node
        level = math.floor(math.log(node.radius, BASE) - _ANGLE_TOLERANCE)
        points = self.lifted[rows]
        centres = [centre]
        nearest = np.full(len(rows), centre)
        while angles.max() > BASE**level:
            centres.append(rows[angles.argmax()])
            new_angles = _pairwise_angles(points, self.lifted[centres[-1]])
            nearest[new_angles < angles] = centres[-1]
            angles = np.minimum(angles, new_angles)
        for child in centres:
            node.children.append(
                self._node(child, rows[nearest == child], angles[nearest == child])
            )
        return node

    def _cosine_bounds(
        self, unit_queries: np.ndarray, nodes: list[Node]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine between each node's rows and each query."""
        centre_angles = _pairwise_angles(
            self.lifted[[node.centre for node in nodes], :-1], unit_queries
        )
        radii = np.array([[node.radius] for node in nodes])
        min_cos = np.cos(np.minimum(centre_angles + radii, math.pi))
        max_cos = np.cos(np.maximum(centre_angles - radii, 0))
        return min_cos - _ANGLE_TOLERANCE, max_cos + _ANGLE_TOLERANCE

    def search(
        self,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        is_eligible: CandidateFilter,
    ) -> TopKResults:
        """Return the top k rows per query and window ``low[query, window]`` to ``high[...]``.

        Queries traverse the tree as a batch, in best-first order. A node is pruned for a query if
        its bounds lie outside all of the query's windows, or below their current top-k scores.
        """
        unit_queries = directions(queries)
        max_scores = np.linalg.norm(queries, axis=1) * self._longest
        exact_type = np.float64 if max_scores.max() < 2**52 else np.int64
        queries, top_k = queries.astype(exact_type), TopKResults(low, k)

        def score_candidates(active: np.ndarray, rows: np.ndarray) -> None:
            scores = (
                queries[active] @ self._vectors[rows].astype(exact_type).T
            ).astype(np.int64)
            is_match = scores[:, None] >= top_k.floor[active, :, None]
            is_match &= scores[:, None] <= high[active, :, None]
            is_match &= is_eligible(active, rows)[:, None]
            query, window, row = np.unravel_index(
                np.flatnonzero(is_match), is_match.shape
            )
            top_k.add(
                active[query] * low.shape[1] + window, rows[row], scores[query, row]
            )

        root_bound = np.full(len(queries), 1 + _ANGLE_TOLERANCE)
        heap = [(0.0, 0, self.root, np.arange(len(queries)), -root_bound, root_bound)]
        tiebreaker = itertools.count(1)
        while heap:
            _, _, node, active, min_cos, max_cos = heapq.heappop(heap)
            start = np.maximum(
                (min_cos * max_scores[active])[:, None], top_k.floor[active]
            )
            end = np.minimum((max_cos * max_scores[active])[:, None], high[active])
            active = active[(start <= end).any(axis=1)]
            if len(active) and node.children:
                bounds = self._cosine_bounds(unit_queries[active], node.children)
                for child, min_cos, max_cos in zip(node.children, *bounds, strict=True):
                    entry = (
                        -max_cos.mean(),
                        next(tiebreaker),
                        child,
                        active,
                        min_cos,
                        max_cos,
                    )
                    heapq.heappush(heap, entry)
            elif len(active):
                # A leaf of duplicate vectors cannot be split, so it can be arbitrarily large.
                for offset in range(0, len(node.rows), self._leaf_size):
                    score_candidates(
                        active, node.rows[offset : offset + self._leaf_size]
                    )
        return top_k
