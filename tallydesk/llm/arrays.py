"""Index arithmetic and hashing on NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return an iterator with one slice per run of equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def run_start_indices(start_mask: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.maximum.accumulate(np.arange(len(start_mask)) * start_mask)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    start_mask = np.ones(len(starts), bool)
    start_mask[1:] = starts[1:] > max_ends[:-1]
    return starts[start_mask], max_ends[np.roll(start_mask, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span that depends only on its content."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        block_indices = concat_ranges(1, counts)
        offsets = np.repeat(starts[long_indices], counts) + 8 * block_indices
        blocks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_indices], counts) - offsets, 8)
            ]
        )
        block_hashes = mix64(
            mix64(blocks) + block_indices.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_indices] += np.add.reduceat(
            block_hashes, counts_to_offsets(counts)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))


def iter_doubling_shifts(covered: int, width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from ``covered`` to ``width`` by repeated doubling."""
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift


def hash_windows(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` positions, from inputs that each span ``covered``."""
    for shift in iter_doubling_shifts(covered, width):
        hashes = mix64(hashes[:-shift] * GOLDEN_RATIO_64 + hashes[shift:])
    return hashes
