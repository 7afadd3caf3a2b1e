"""Weighted word shingles, their probability Jaccard similarity and its ProbMinHash estimate.

Each text is represented as a distribution over its shingles. If no shingle repeats, probability
Jaccard (Moulton and Jiang, 2018) equals the standard Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallydesk.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    is_run_start,
    concat_ranges,
    hash_spans,
)
from tallydesk.llm.texts import Texts

# One text's distinct shingle hashes in ascending order, and their occurrence counts.
Bag = tuple[np.ndarray, np.ndarray]

# When few shingles remain, each draws several arrivals to amortize the fixed cost of a round.
_ARRIVALS_PER_ROUND = 8192


@dataclass(frozen=True)
class ShingleBags:
    """Concatenated shingle bags of several texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> ShingleBags:
        """Shingle a column. A text with fewer than ``width`` words, even zero, yields one shingle."""
        words = Texts.of(column).words()
        text_idx, _, hashes = words.windows(width)
        short_idx = np.flatnonzero(words.counts < width)
        short_text_hashes = hash_spans(
            words.hashes.view(np.uint8),
            8 * words.bounds[short_idx],
            8 * words.bounds[short_idx + 1],
        )
        hashes = np.insert(
            hashes, np.searchsorted(text_idx, short_idx), short_text_hashes
        )
        bounds = counts_to_offsets(np.maximum(words.counts - width + 1, 1))
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        run_start_mask = is_run_start(hashes)
        run_start_mask[bounds[:-1]] = True
        run_starts = np.flatnonzero(run_start_mask)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=bounds[-1]),
            np.searchsorted(run_starts, bounds),
        )

    def bags(self) -> list[Bag]:
        """Return one bag per text."""
        spans = pairwise(self.bounds.tolist())
        return [
            (self.hashes[start:end], self.weights[start:end]) for start, end in spans
        ]


def signatures(shingles: ShingleBags, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` 16-bit registers for each text.

    Two texts match in a register with probability equal to their similarity.

    Every shingle is a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. A register stores the shingle that arrives first. A shingle is dropped once its
    arrival time reaches the maximum over its text's registers, which for long texts takes one
    arrival (ProbMinHash1a; Ertl, 2020).
    """
    bag_sizes = np.diff(shingles.bounds)
    min_times = np.full(len(bag_sizes) * size, np.inf)
    register_hashes = np.zeros(len(bag_sizes) * size, np.uint64)
    text_idx = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    hashes = shingles.hashes
    rates = shingles.weights
    prev_elapsed = np.zeros(len(text_idx))
    num_drawn = 0
    while len(hashes):
        num_arrivals = min(size, max(1, _ARRIVALS_PER_ROUND // len(hashes)))
        counters = np.arange(
            num_drawn + 1, num_drawn + num_arrivals + 1, dtype=np.uint64
        )
        random_bits = mix64(hashes + counters[:, None] * GOLDEN_RATIO_64)
        wait_times = -np.log(
            ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        )
        wait_times[0] += prev_elapsed
        elapsed = np.cumsum(wait_times, axis=0) if num_arrivals > 1 else wait_times
        arrival_times = (elapsed / rates).ravel()
        registers = (
            text_idx * size + ((random_bits.view(np.int64) & 0xFFFFFF) * size >> 24)
        ).ravel()
        np.minimum.at(min_times, registers, arrival_times)
        earliest_idx = np.flatnonzero(arrival_times == min_times[registers])
        register_hashes[registers[earliest_idx]] = hashes[earliest_idx % len(hashes)]

        stop_times = min_times.reshape(-1, size).max(axis=1)
        active = np.flatnonzero(arrival_times[-len(hashes) :] < stop_times[text_idx])
        hashes = hashes[active]
        rates = rates[active]
        text_idx = text_idx[active]
        prev_elapsed = elapsed[-1, active]
        num_drawn += num_arrivals
    salts = np.arange(size, dtype=np.uint64) * GOLDEN_RATIO_64
    return mix64(register_hashes.reshape(-1, size) + salts).astype(np.uint16)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the exact similarity: sum over shared i of 1 / sum over j of max(xj / xi, yj / yi)."""
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_idx = np.searchsorted(right_hashes[:-1], left_hashes)
    is_shared = right_hashes[right_idx] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_idx[is_shared]]
    # After sorting by x / y, the max is yj / yi for shingles before i and xj / xi for the rest.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - x.cumsum() + x
    y_prefix_sum = right_weights.sum() - y.sum() + y.cumsum() - y
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


class BagOverlapIndex:
    """An index of bags over a shared shingle vocabulary, for one-to-many comparisons."""

    def __init__(self, bags: list[Bag]) -> None:
        self._sizes = np.array([len(hashes) for hashes, _ in bags])
        self._bounds = counts_to_offsets(self._sizes)
        vocabulary, self._numbers = np.unique_inverse(
            np.concatenate([hashes for hashes, _ in bags])
        )
        self._shares = np.concatenate([weights / weights.sum() for _, weights in bags])
        self._own_shares = np.zeros(len(vocabulary))

    def within_reach(
        self, query_idx: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the candidates sharing enough weight with bag ``query_idx`` to reach ``threshold``.

        If shared shingles make up fractions ``a`` and ``b`` of the two texts, the similarity is at
        most ``ab / (a + b - ab)``. This upper bound is exact if no shingle repeats.
        """
        if not len(candidates):
            return candidates
        query_slice = slice(self._bounds[query_idx], self._bounds[query_idx + 1])
        candidate_positions = concat_ranges(
            self._bounds[candidates], self._sizes[candidates]
        )
        self._own_shares[self._numbers[query_slice]] = self._shares[query_slice]
        shared_weights = self._own_shares[self._numbers[candidate_positions]]
        self._own_shares[self._numbers[query_slice]] = 0
        offsets = counts_to_offsets(self._sizes[candidates])[:-1]
        a = np.add.reduceat(shared_weights, offsets)
        b = np.add.reduceat(
            self._shares[candidate_positions] * (shared_weights > 0), offsets
        )
        return candidates[(a > 0) & (a * b >= threshold * (a + b - a * b))]
