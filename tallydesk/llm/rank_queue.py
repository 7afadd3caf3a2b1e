"""A priority queue of suffix tuples that spills to storage to bound memory usage."""

from __future__ import annotations

import logging
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from tallydesk.sources.folder import hadoop_location
from tallydesk.sources.scratch import temporary_folder

# Each tuple is a row of four 32-bit integers; the first is its priority.
_TUPLE_DTYPE = np.dtype("V16")
# The file systems that Python tasks can open through Arrow.
_SUPPORTED_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")


@dataclass(frozen=True)
class SpillConfig:
    """The spill directory and the capacity, in tuples, of each of a queue's two buffers."""

    folder: str
    capacity: int

    def new_file(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and a spill file path that is unique across tasks and attempts."""
        filesystem, spill_dir = fs.FileSystem.from_uri(
            self.folder.replace("s3a://", "s3://", 1)
        )
        return filesystem, f"{spill_dir}/run-{uuid4().hex}"


def create_shared_spill(spark: SparkSession, capacity: int) -> SpillConfig:
    """Return a spill config for a new directory in the shared scratch space.

    The URI is fully qualified so that tasks do not treat it as a local path. If tasks cannot open
    its file system, a warning is logged immediately and queues stay in memory.
    """
    filesystem, path = hadoop_location(spark, temporary_folder(spark, "suffixes"))
    spill_uri = filesystem.makeQualified(path).toUri()
    if spill_uri.getScheme() not in _SUPPORTED_SCHEMES:
        logging.getLogger(__name__).warning(
            "queues cannot spill to %s", spill_uri.toString()
        )
        capacity = sys.maxsize
    return SpillConfig(spill_uri.toASCIIString(), capacity)


def _unpack_fields(items: np.ndarray) -> np.ndarray:
    return items.view(np.int32).reshape(-1, 4)


class RankQueue:
    """A monotone bucket queue of tuples in which each rank below ``size`` occurs exactly once.

    Ranks are consumed one page at a time. Tuples for later pages are buffered and spilled as one
    run per page whenever the buffer fills. Each run is read once, sequentially, and then deleted.
    """

    def __init__(self, size: int, spill: SpillConfig) -> None:
        self._size = size
        self._spill = spill
        self._first_rank = 0
        self._page = np.empty(min(size, spill.capacity), _TUPLE_DTYPE)
        self._present = np.zeros(len(self._page) + 1, bool)
        self._waiting: list[np.ndarray] = []
        self._waiting_count = 0
        self._runs: dict[int, list[tuple[fs.FileSystem, str]]] = defaultdict(list)

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, one per row, whose ranks have not been consumed yet."""
        items = np.ascontiguousarray(tuples, np.int32).view(_TUPLE_DTYPE).ravel()
        slots = tuples[:, 0] - self._first_rank
        in_later_page = slots >= len(self._page)
        if in_later_page.any():
            self._hold(items[in_later_page])
            items = items[~in_later_page]
            slots = slots[~in_later_page]
        self._page[slots] = items
        self._present[slots] = True

    def drain(self) -> Iterator[np.ndarray]:
        """Yield all tuples in rank order, in batches that end at a missing rank or page boundary.

        The caller must push the missing rank before requesting the next batch.
        """
        for first_rank in range(0, self._size, len(self._page)):
            if first_rank:
                self._turn_to(first_rank)
            offset = 0
            while offset < min(len(self._page), self._size - first_rank):
                count = int(self._present[offset:].argmin())
                if not count:
                    raise LookupError(f"rank {first_rank + offset} was never pushed")
                yield _unpack_fields(self._page[offset : offset + count].copy())
                offset += count

    def _hold(self, items: np.ndarray) -> None:
        self._waiting.append(items)
        self._waiting_count += len(items)
        if self._waiting_count <= self._spill.capacity:
            return
        buffered = np.concatenate(self._take_waiting())
        page_ids = _unpack_fields(buffered)[:, 0] // len(self._page)
        for page_id in np.flatnonzero(np.bincount(page_ids)).tolist():
            filesystem, path = self._spill.new_file()
            with filesystem.open_output_stream(path) as stream:
                stream.write(buffered[page_ids == page_id].view(np.uint8))
            self._runs[page_id].append((filesystem, path))

    def _take_waiting(self) -> list[np.ndarray]:
        buffered, self._waiting, self._waiting_count = self._waiting, [], 0
        return buffered

    def _turn_to(self, first_rank: int) -> None:
        self._first_rank = first_rank
        self._present[:] = False
        for items in self._take_waiting():
            self.push(_unpack_fields(items))
        for filesystem, path in self._runs.pop(first_rank // len(self._page), []):
            with filesystem.open_input_stream(path) as stream:
                self.push(_unpack_fields(np.frombuffer(stream.read(), _TUPLE_DTYPE)))
            filesystem.delete_file(path)
