"""Candidate filtering for cosine similarity search using the pigeonhole principle.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
When their coordinates are split into blocks, at least one block stays within its proportional
share of that distance budget. A random rotation first spreads differences evenly over the blocks.

Rotated coordinates are quantized to small integers, and the budget is widened to cover the rounding
error. Block distances are then exact, so all tasks agree on the first block in which a pair matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallydesk.llm.arrays import GOLDEN_RATIO_64, mix64

# Dot products of quantized coordinates stay below 2 ** 24, so they are exact in float32.
_SCALE = 1024
_ROTATION_ROUNDS = 3
_ROWS_PER_STRIP = 128


@dataclass(frozen=True)
class Subspaces:
    """Decomposition into blocks of ``block_size`` coordinates for one dimension and threshold."""

    dimensions: int
    block_size: int
    threshold: float

    @property
    def blocks(self) -> int:
        """Number of blocks. Vectors are zero-padded before rotation."""
        return math.ceil(self.dimensions / self.block_size)

    @property
    def budget(self) -> int:
        """Squared distance bound that a similar pair satisfies in at least one block."""
        radius = _SCALE * math.sqrt((2 - 2 * self.threshold) / self.blocks)
        return math.ceil((radius + math.sqrt(self.block_size)) ** 2)

    @property
    def reach(self) -> int:
        """Maximum distance along one axis between two points within the budget."""
        return math.isqrt(self.budget)

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors using sign flips and Hartley transforms, then quantize them.

        Returns integer coordinates indexed by (vector, block, axis).
        """
        width = self.blocks * self.block_size
        rotated = np.pad(unit_vectors, ((0, 0), (0, width - self.dimensions)))
        hashes = mix64(
            np.arange(1, _ROTATION_ROUNDS * width + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        for signs in np.where(hashes.view(np.int64) < 0, -1, 1).reshape(-1, width):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return (
            np.rint(rotated * _SCALE)
            .astype(np.int16)
            .reshape(len(unit_vectors), self.blocks, -1)
        )

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to grid cells, returning point indices, cell keys and home-cell flags.

        Each point is also replicated to adjacent cells within the budget that sort after its home
        cell. Any two points within the budget thus share exactly one cell that is home to either.
        """
        num_axes, width = points.shape[1], 2 * self.reach
        cell, offset = np.divmod(points.astype(np.int64), width)
        in_upper_half = offset >= self.reach
        gaps = np.where(in_upper_half, width - offset, offset + 1)
        shifts = np.arange(2**num_axes)[:, None] >> np.arange(num_axes) & 1
        is_assigned = (gaps**2 @ shifts.T <= self.budget) & in_upper_half[
            :, shifts.argmax(axis=1)
        ]
        is_assigned[:, 0] = True
        point_idx, shift_idx = np.nonzero(is_assigned)
        target_cell = cell[point_idx] + shifts[shift_idx] * np.where(
            in_upper_half[point_idx], 1, -1
        )
        weights = mix64(
            np.arange(1, num_axes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).view(np.int64)
        return point_idx, target_cell @ weights, shift_idx == 0

    def within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the (left, right) point pairs of one block within the budget."""
        scores = (2 * left) @ right.T
        scores -= np.einsum("ij,ij->i", right, right)
        return scores >= np.einsum("ij,ij->i", left, left)[:, None] - self.budget

    def range_join(
        self,
        points: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        forward_only: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sweep along the last axis, yielding batches of left rows, right rows and a match mask.

        With ``forward_only``, a left row is paired only with rows that follow it in sweep order.
        """
        coords = points[:, -1]
        rank = np.argsort(np.argsort(coords, kind="stable"))
        left = left[np.argsort(rank[left])]
        right = right[np.argsort(rank[right])]
        right_coords = coords[right]
        right_points = points[right]
        for offset in range(0, len(left), _ROWS_PER_STRIP):
            strip = left[offset : offset + _ROWS_PER_STRIP]
            start = np.searchsorted(
                right_coords, coords[strip[0]] - (0 if forward_only else self.reach)
            )
            end = np.searchsorted(
                right_coords, coords[strip[-1]] + self.reach, side="right"
            )
            is_match = self.within_budget(points[strip], right_points[start:end])
            hits = np.flatnonzero(is_match.any(axis=0))
            candidates = right[start + hits]
            is_match = is_match[:, hits]
            if forward_only:
                is_match &= rank[strip, None] < rank[candidates]
            yield strip, candidates, is_match
