"""A Bloom filter of 64-bit hashes, built on the executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.arrays import mix64
from tallydesk.llm.texts import Texts

# The size of the bitmaps that Spark can merge.
_PAGE_BYTES = 4096
_BYTES_PER_KEY = 6
_MAX_PROBES = 8


def _get_bit_positions(
    hashes: np.ndarray, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    byte_indices = (hashes >> np.uint64(32)) * np.uint64(num_bytes) >> np.uint64(32)
    return byte_indices.view(np.int64), np.uint8(1) << (hashes.astype(np.uint8) & 7)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    bits: np.ndarray
    probes: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        hash_batches: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
        expected_keys: int,
        max_bytes: int,
    ) -> BloomFilter:
        """Build a filter sized for about ``expected_keys`` hashes.

        At most ``max_bytes``, rounded up to whole pages, are collected to the driver.
        """
        expected_keys = max(expected_keys, 1)
        num_bytes = (
            math.ceil(min(expected_keys * _BYTES_PER_KEY, max_bytes) / _PAGE_BYTES)
            * _PAGE_BYTES
        )
        probes = min(
            math.ceil(8 * num_bytes / expected_keys * math.log(2)), _MAX_PROBES
        )

        def build_partition_bitmap(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(num_bytes, np.uint8)
            for hashes in hash_batches(batches):
                for _ in range(probes):
                    np.bitwise_or.at(bits, *_get_bit_positions(hashes, num_bytes))
                    hashes = mix64(hashes)
            pages = bits.reshape(-1, _PAGE_BYTES)
            used_indices = np.flatnonzero(pages.any(axis=1))
            bitmaps = pa.array(
                [page.tobytes() for page in pages[used_indices]], pa.binary()
            )
            yield pa.record_batch({"page": used_indices, "bits": bitmaps})

        pages = df.mapInArrow(build_partition_bitmap, "page long, bits binary").groupBy(
            "page"
        )
        page_indices, merged = pages.agg(F.bitmap_or_agg("bits")).toArrow().columns
        bits = np.zeros((num_bytes // _PAGE_BYTES, _PAGE_BYTES), np.uint8)
        bits[page_indices.to_numpy()] = Texts.of(merged.combine_chunks()).data.reshape(
            -1, _PAGE_BYTES
        )
        return cls(bits.ravel(), probes)

    def members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain, in ascending order."""
        indices = np.arange(len(hashes))
        for _ in range(self.probes):
            byte_indices, bit_masks = _get_bit_positions(hashes, len(self.bits))
            hits = np.flatnonzero(self.bits[byte_indices] & bit_masks)
            indices = indices[hits]
            hashes = mix64(hashes[hits])
        return indices
