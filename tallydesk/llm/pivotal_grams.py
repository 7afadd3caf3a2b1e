"""The pivotal prefix filter (Deng, Li and Feng, 2014) for bigrams and edit distance 1.

A word's *prefix* is its three rarest bigrams, and its *pivots* are two of them that do not overlap.
One edit changes at most one pivot. For two words one edit apart, the one whose prefix ends on the
rarer bigram has an unchanged pivot in the other's prefix, shifted by at most one position.

Bigrams are hashed into a fixed number of buckets to keep the frequency table small for any alphabet.
Colliding bigrams are treated as equal, which can add candidates but causes no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.arrays import counts_to_offsets, mix64, concat_ranges
from tallydesk.llm.texts import Texts

GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = 3
NUM_BUCKETS = 1 << 16
# A pivot is among the first three occurrences of its bigram, and an edit can add two more before
# it. A prefix that ends on a repeated bigram therefore includes up to four more occurrences.
_TIES = 4


@dataclass(frozen=True)
class Bigrams:
    """Bigrams stored as parallel arrays of word index, position in the word and hash bucket."""

    word: np.ndarray
    position: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Bigrams:
        """Extract all bigrams from ``words``. Each word must have at least two code points."""
        text = Texts.of(words).data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = pc.utf8_length(words).to_numpy()
        word_idx = np.repeat(np.arange(len(words)), lengths - 1)
        position = concat_ranges(0, lengths - 1)
        offsets = counts_to_offsets(lengths)[word_idx] + position
        bucket = mix64(
            code_points[offsets] << np.uint64(32) | code_points[offsets + 1]
        ) % np.uint64(NUM_BUCKETS)
        return cls(word_idx, position, bucket.astype(np.int64))

    def __getitem__(self, index: np.ndarray) -> Bigrams:
        return Bigrams(self.word[index], self.position[index], self.bucket[index])

    def lists(self) -> pa.ListArray:
        """Return a list of (``gram``, ``position``) structs for each word."""
        columns = [self.bucket.astype(np.int32), self.position.astype(np.int32)]
        grams = pa.StructArray.from_arrays(columns, ["gram", "position"])
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(self.word)).astype(np.int32), grams
        )


def select_min_weight_disjoint_grams(
    positions: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return each row's column indices of the ``count`` disjoint bigrams of minimum total weight.

    Positions must be ascending within a row. Uses dynamic programming: ``min_weight[row, i]`` is the
    minimum weight of a selection ending at ``i``, and each step extends the best selection that
    ends before the new bigram starts.
    """
    can_follow = positions[:, :, None] - positions[:, None, :] >= GRAM_SIZE
    min_weight, backpointers = weights, []
    for _ in range(count - 1):
        prev_weights = np.where(can_follow, min_weight[:, None, :], np.inf)
        backpointers.append(prev_weights.argmin(axis=2))
        min_weight = weights + prev_weights.min(axis=2)
    selected = [min_weight.argmin(axis=1, keepdims=True)]
    for predecessors in reversed(backpointers):
        selected.append(np.take_along_axis(predecessors, selected[-1], axis=1))
    return np.hstack(selected[::-1])


class GramFrequencyOrder:
    """A global ordering of bigram buckets by ascending frequency."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies
        self._ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(
            np.int32
        )

    def signatures(self, words: pa.Array) -> tuple[Bigrams, Bigrams, np.ndarray]:
        """Return pivots, prefixes and last prefix ranks. Words must have at least four code points."""
        grams = Bigrams.of(words)
        rank_in_word = grams.position
        grams = grams[
            np.argsort(
                grams.word * NUM_BUCKETS + self._ranks[grams.bucket], kind="stable"
            )
        ]
        ranks = self._ranks[grams.bucket]
        last_ranks = ranks[rank_in_word == PREFIX_LENGTH - 1]
        prefix = grams[
            (rank_in_word < PREFIX_LENGTH + _TIES) & (ranks <= last_ranks[grams.word])
        ]

        prefix_idx = np.flatnonzero(rank_in_word < PREFIX_LENGTH).reshape(
            -1, PREFIX_LENGTH
        )
        prefix_idx = np.take_along_axis(
            prefix_idx, np.argsort(grams.position[prefix_idx]), axis=1
        )
        weights = self._frequencies[grams.bucket[prefix_idx]]
        pivot_idx = select_min_weight_disjoint_grams(
            grams.position[prefix_idx], weights, NUM_PIVOTS
        )
        return (
            grams[np.take_along_axis(prefix_idx, pivot_idx, axis=1).ravel()],
            prefix,
            last_ranks,
        )
