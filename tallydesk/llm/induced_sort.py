"""Induced suffix sorting with disk-backed queues and longest common prefix (LCP) lengths.

A suffix is *S-type* (small) if it sorts before the next suffix and *L-type* (large) otherwise. An
S-type suffix that follows an L-type one is a leftmost S-type (*LMS*) suffix, or *seed*. Given the
sorted LMS suffixes, an ascending pass induces every L-type suffix and a descending pass every
S-type one, each from its successor in the text. The LMS suffixes are sorted by recursing on a text
at most half as long (SA-IS; Nong, Zhang and Chan, 2009).

As in eSAIS (Bingmann, Fischer and Osipov, 2013), the suffix array is not held in memory. Suffixes
are streamed through priority queues as tuples that include their LCP with a neighbour. The text
and the LMS positions do stay in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallydesk.llm.arrays import counts_to_offsets, is_run_start, run_start_indices
from tallydesk.llm.rank_queue import RankQueue, SpillConfig

RANK, POSITION, NEIGHBOUR, SHARED = range(4)

_UNKNOWN = -1
_COMPARISON_BATCH_SIZE = 128
_TUPLES_PER_BLOCK = 1 << 16


def _build_tuples(positions: np.ndarray) -> np.ndarray:
    tuples = np.full((len(positions), 4), _UNKNOWN, np.int32)
    tuples[:, POSITION] = positions
    return tuples


def _coalesce_blocks(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches of tuples into larger blocks, preserving order."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch)
        if size >= _TUPLES_PER_BLOCK:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using a sparse table."""
    level = np.frexp(ends - starts)[1] - 1
    table = np.empty((level.max() + 1, len(values)), np.int16)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    return np.minimum(table[level, starts], table[level, ends - (1 << level)])


class _RecursionLevel:
    """The text and bucket layout for one level of the SA-IS recursion.

    Suffixes are bucketed by their first symbol and its run length. This allows a whole run of
    equal symbols to be induced at once instead of one suffix at a time.
    """

    def __init__(self, text: np.ndarray, spill: SpillConfig) -> None:
        padded = np.concatenate([text, np.zeros(_COMPARISON_BATCH_SIZE, text.dtype)])
        self.text, self.spill = padded[: len(text)], spill
        self.ahead = sliding_window_view(padded, _COMPARISON_BATCH_SIZE)
        starts = np.flatnonzero(is_run_start(text)).astype(np.int32)
        symbols = text[starts]
        lengths = np.diff(starts, append=np.int32(len(text)))
        is_s_run = np.append(symbols[:-1] < symbols[1:], True)
        self.is_small = np.repeat(is_s_run, lengths)
        self.is_seed = self.is_small & ~np.roll(self.is_small, 1)
        self.seeds = np.flatnonzero(self.is_seed).astype(np.int32)
        # The text is treated as circular, so the first suffix induces the last one.
        self.run_before = np.zeros(len(text), np.min_scalar_type(-lengths.max() - 1))
        self.run_before[starts] = np.roll(lengths, 1)

        # Longer runs sort later among a symbol's L-type suffixes and earlier among its S-type ones.
        max_run_lengths = np.zeros(int(text.max()) + 1, np.int32)
        np.maximum.at(max_run_lengths, symbols, lengths)
        bounds = counts_to_offsets(2 * max_run_lengths).astype(np.int32)
        repeats = np.repeat(starts + lengths - 1, lengths) - np.arange(
            len(text), dtype=np.int32
        )
        buckets = np.where(
            self.is_small, bounds[1:][text] - 1 - repeats, bounds[text] + repeats
        )
        self.bucket = buckets.astype(np.min_scalar_type(bounds[-1]))
        self.large_below, self.small_below, self.seeds_below = (
            counts_to_offsets(np.bincount(self.bucket[mask], minlength=bounds[-1]))
            for mask in (~self.is_small, self.is_small, self.is_seed)
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Scan the text for the LCP of each pair of distinct suffixes, capped at ``limit``."""
        lcp = np.zeros(len(left), np.int32)
        active = self.text[left] == self.text[right]
        width = 8
        while len(rows := np.flatnonzero(active & (lcp < limit))):
            left_pos = left[rows] + lcp[rows]
            right_pos = right[rows] + lcp[rows]
            differs = self.ahead[left_pos, :width] != self.ahead[right_pos, :width]
            active[rows] = all_equal = ~differs.any(axis=1)
            lcp[rows] += np.where(all_equal, width, differs.argmax(axis=1))
            width = min(4 * width, _COMPARISON_BATCH_SIZE)
        return np.minimum(lcp, limit)

    def _link(
        self, batch: np.ndarray, last_tuple: np.ndarray | None, cap: int
    ) -> np.ndarray:
        """Return the tuples with neighbour and LCP set relative to the previously dequeued tuple.

        Usually one of the two already stores their LCP. The text is scanned only where they were
        induced separately: at the start of a bucket or batch, and at S-type/L-type boundaries.
        """
        if last_tuple is None:
            last_tuple = np.array(
                [[_UNKNOWN, _UNKNOWN, batch[0, POSITION], 0]], np.int32
            )
        prev = np.concatenate([last_tuple, batch[:-1]])
        linked = batch.copy()
        linked[:, NEIGHBOUR] = prev[:, POSITION]
        has_reverse_link = prev[:, NEIGHBOUR] == batch[:, POSITION]
        np.copyto(linked[:, SHARED], prev[:, SHARED], where=has_reverse_link)
        missing = np.flatnonzero(
            ~has_reverse_link & (batch[:, NEIGHBOUR] != prev[:, POSITION])
        )
        linked[missing, SHARED] = self.compare(
            batch[missing, POSITION], prev[missing, POSITION], cap
        )
        return linked

    def _scan(
        self, queue: RankQueue, next_rank: np.ndarray, induce_mask: np.ndarray, cap: int
    ) -> Iterator[np.ndarray]:
        """Drain the queue, inducing runs in ``induce_mask`` at their buckets' next free ranks."""
        last_tuple = None
        induce_counts = self.run_before * np.roll(induce_mask, 1)
        for dequeued in queue.drain():
            batch = self._link(dequeued, last_tuple, cap) if cap else dequeued
            last_tuple = dequeued[-1:]
            yield batch

            sources = np.arange(len(batch)).repeat(induce_counts[batch[:, POSITION]])
            steps = np.arange(1, len(sources) + 1) - run_start_indices(
                is_run_start(sources)
            )
            positions = (batch[:, POSITION][sources] - steps) % len(self.text)
            buckets = self.bucket[positions]
            order = buckets.argsort(kind="stable")
            buckets = buckets[order]
            is_head = is_run_start(buckets)
            induced = _build_tuples(positions[order])
            induced[:, RANK] = (
                next_rank[buckets]
                + np.arange(len(is_head))
                - run_start_indices(is_head)
            )
            np.add.at(next_rank, buckets, 1)
            if cap and len(non_heads := np.flatnonzero(~is_head)):
                curr = order[non_heads]
                prev = order[non_heads - 1]
                source_lcp = _range_minima(
                    batch[:, SHARED], sources[prev] + 1, sources[curr] + 1
                )
                induced[non_heads, NEIGHBOUR] = positions[prev]
                induced[non_heads, SHARED] = np.minimum(source_lcp + steps[curr], cap)
            queue.push(induced)

    def _place_large(self, lms_blocks: Iterable[np.ndarray], cap: int) -> RankQueue:
        """Run the ascending pass and return all L-type suffixes queued for the descending pass."""
        size, remaining = len(self.text), len(self.seeds)
        ascending = RankQueue(int(self.large_below[-1]) + remaining, self.spill)
        for block in lms_blocks:
            l_type_offsets = self.large_below[1:][self.bucket[block[:, POSITION]]]
            block[:, RANK] = l_type_offsets + remaining - 1 - np.arange(len(block))
            remaining -= len(block)
            ascending.push(block)

        descending = RankQueue(size, self.spill)
        first_ranks = self.large_below + self.seeds_below
        skipped = self.small_below - self.seeds_below
        for block in _coalesce_blocks(
            self._scan(ascending, first_ranks, ~self.is_small, cap)
        ):
            l_type = block.compress(~self.is_small[block[:, POSITION]], axis=0)
            l_type[:, RANK] = (
                size - 1 - l_type[:, RANK] - skipped[self.bucket[l_type[:, POSITION]]]
            )
            descending.push(l_type)
        return descending

    def induce(
        self, lms_blocks: Iterable[np.ndarray], cap: int
    ) -> Iterator[np.ndarray]:
        """Induce all suffixes from LMS suffixes, both in descending order. ``cap=0`` skips LCPs."""
        first_ranks = len(self.text) - (self.large_below + self.small_below)[1:]
        queue = self._place_large(lms_blocks, cap)
        return _coalesce_blocks(self._scan(queue, first_ranks, self.is_small, cap))

    def _seed_names(self) -> np.ndarray:
        """Return the dense rank of each LMS substring (from one LMS position to the next)."""
        by_bucket = self.seeds[np.argsort(self.bucket[self.seeds], kind="stable")[::-1]]
        positions = (
            block[:, POSITION]
            for block in self.induce([_build_tuples(by_bucket)], cap=0)
        )
        sorted_lms = np.concatenate([pos[self.is_seed[pos]] for pos in positions])[::-1]
        lms_idx = (self.is_seed.cumsum(dtype=np.int32) - 1)[sorted_lms]
        lengths = np.diff(self.seeds, append=self.seeds[-1])[lms_idx] + 1
        differs = lengths[1:] != lengths[:-1]
        differs |= (
            self.compare(sorted_lms[1:], sorted_lms[:-1], lengths[1:] * ~differs)
            < lengths[1:]
        )
        ranks = np.zeros(len(sorted_lms), np.int32)
        ranks[lms_idx[1:]] = differs.cumsum()
        return ranks

    def sorted_seeds(self, cap: int) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in descending order, each with its LCP with the previous one."""
        reduced_text = self._seed_names()
        if reduced_text.max() + 1 < len(reduced_text):
            blocks = iter_sorted_suffixes(reduced_text, cap, self.spill)
        else:
            blocks = [_build_tuples(np.argsort(reduced_text)[::-1])]
        for block in blocks:
            linked = np.flatnonzero(block[:, SHARED] > 0)
            curr, prev, reduced_lcp = block[linked, POSITION:].T
            # Equal ranks imply equal LMS substrings, so only the next substring needs comparing.
            left = self.seeds[curr + reduced_lcp]
            right = self.seeds[prev + reduced_lcp]
            known_lcp = left - self.seeds[curr]
            lms_block = _build_tuples(self.seeds[block[:, POSITION]])
            lms_block[linked, NEIGHBOUR] = self.seeds[prev]
            lms_block[linked, SHARED] = known_lcp + self.compare(
                left, right, cap - known_lcp
            )
            yield lms_block


def iter_sorted_suffixes(
    text: np.ndarray, cap: int, spill: SpillConfig
) -> Iterator[np.ndarray]:
    """Iterate over all suffixes in descending order, as blocks of tuples.

    ``text`` must have at least two symbols and end in a unique 0 sentinel. ``SHARED`` holds each
    suffix's LCP with the previous one, capped at ``cap``.
    """
    level = _RecursionLevel(text, spill)
    return level.induce(level.sorted_seeds(cap), cap)
