"""SimHash fingerprints of sliding windows, and exact search within a Hamming radius."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np

from tallydesk.llm.arrays import (
    counts_to_offsets,
    merge_spans,
    mix64,
    concat_ranges,
    iter_run_slices,
)

# Each window has 64 one-byte counters, packed eight per machine word.
MAX_WINDOW = 254
_EVERY_BYTE = np.uint64(0x0101010101010101)
_BITS = np.arange(8, dtype=np.uint64)[:, None]

_BITS_PER_FINGERPRINT = 64
_FEATURES_PER_STEP = 1 << 16
_PAIRS_PER_STEP = 1 << 20


class SlidingSimHash:
    """Per-bit prefix sums over a sequence of 64-bit features, reusable across window sizes."""

    def __init__(self, features: np.ndarray) -> None:
        # Counters overflow into adjacent bytes, but the carries cancel when sums are subtracted.
        self._sums = np.zeros((8, len(features) + 1), np.uint64)
        np.cumsum((features >> _BITS) & _EVERY_BYTE, axis=1, out=self._sums[:, 1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of every window of ``size`` features."""
        counts = self._sums[:, size:] - self._sums[:, :-size]
        majority = (counts.view(np.uint8) > size // 2).view(np.uint64)
        majority <<= _BITS
        return np.bitwise_or.reduce(majority, axis=0)


def window_fingerprints(
    features: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Fingerprint the windows at ascending ``starts``, reading only the features they cover."""
    result = np.empty(len(starts), np.uint64)
    for batch in iter_run_slices(starts // _FEATURES_PER_STEP):
        span_starts, span_ends = merge_spans(starts[batch], starts[batch] + size)
        covered = concat_ranges(span_starts, span_ends - span_starts)
        fingerprints = SlidingSimHash(features[covered]).fingerprints(size)
        result[batch] = fingerprints[np.searchsorted(covered, starts[batch])]
    return result


class HammingIndex:
    """Multi-index search by combinations of blocks (Manku, Jain and Das Sarma, 2007).

    When split into ``radius + k`` blocks, two fingerprints within the radius match in at least
    ``k``. Each combination of ``k`` blocks keys a hash table, so no neighbour is missed. Larger
    indexes use a larger ``k``, which means more tables but longer keys with fewer collisions.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        def estimate_cost(k: int) -> float:
            key_bits = _BITS_PER_FINGERPRINT * k / (radius + k)
            return math.comb(radius + k, k) * (1 + len(fingerprints) / 2**key_bits)

        self._fingerprints = fingerprints
        self._radius = radius
        self.key_blocks = min(
            range(1, _BITS_PER_FINGERPRINT - radius + 1), key=estimate_cost
        )
        num_blocks = radius + self.key_blocks
        bits = np.uint64(1) << np.arange(_BITS_PER_FINGERPRINT, dtype=np.uint64)
        self._blocks = [bits[start::num_blocks].sum() for start in range(num_blocks)]

    def _same_key(
        self, queries: np.ndarray, mask: np.uint64
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Build one hash table and yield candidate query and entry indices in bounded batches."""
        num_buckets = 2 << len(self._fingerprints).bit_length()
        entry_buckets = mix64(self._fingerprints & mask).view(np.int64) & (
            num_buckets - 1
        )
        query_buckets = mix64(queries & mask).view(np.int64) & (num_buckets - 1)
        sizes = np.bincount(entry_buckets, minlength=num_buckets)
        entries = np.argsort(entry_buckets)
        offsets = counts_to_offsets(sizes)
        hits = np.flatnonzero(sizes[query_buckets])
        starts = offsets[query_buckets[hits]]
        counts = sizes[query_buckets[hits]]
        for batch in iter_run_slices(counts.cumsum() // _PAIRS_PER_STEP):
            yield np.repeat(hits[batch], counts[batch]), entries[
                concat_ranges(starts[batch], counts[batch])
            ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all distinct pairs within the radius."""
        pairs = [np.empty((2, 0), np.int64)]
        for selected in combinations(self._blocks, self.key_blocks):
            skipped = [
                x
                for x in self._blocks[: self._blocks.index(selected[-1])]
                if x not in selected
            ]
            for query_idx, entry_idx in self._same_key(queries, sum(selected)):
                differences = queries[query_idx] ^ self._fingerprints[entry_idx]
                matches = np.flatnonzero(np.bitwise_count(differences) <= self._radius)
                # Deduplicate: emit a pair only from the table keyed on its first matching blocks.
                matches = matches[differences[matches] & sum(selected) == 0]
                for block in skipped:
                    matches = matches[differences[matches] & block != 0]
                pairs.append(np.stack([query_idx[matches], entry_idx[matches]]))
        return tuple(np.hstack(pairs))
