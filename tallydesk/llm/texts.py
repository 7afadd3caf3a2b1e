"""Flat byte and word array views over Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    iter_run_slices,
    hash_spans,
    hash_windows,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of about this size to limit per-task memory use.
CHUNK_BYTES = 1 << 18


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into row slices, each exceeding ``chunk_bytes`` by at most its last text."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    return iter_run_slices(offsets[:-1] // chunk_bytes)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller chunks based on the byte size of ``text``."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 bytes of a batch of texts; text ``i`` is ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def not_blank(self) -> np.ndarray:
        """Return a mask of non-whitespace bytes (anything but space, tab, LF, VT, FF or CR)."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def words(
        self, word_mask: np.ndarray | None = None, breaks: np.ndarray | int = 0
    ) -> Words:
        """Tokenize each text into maximal runs of ``word_mask`` bytes (default: non-whitespace).

        Runs are also split before each byte offset in ``breaks``.
        """
        word_mask = self.not_blank() if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = continues_word[breaks] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        hashes = hash_spans(self.data, starts, ends)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of words; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each text's ``width``-word windows."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        return text_idx, starts, hash_windows(self.hashes, width)[starts]
