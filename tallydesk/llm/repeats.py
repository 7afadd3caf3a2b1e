"""Shared helpers for the two exact substring operators: hot-key salting and span removal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.arrays import counts_to_offsets, merge_spans, is_run_start
from tallydesk.llm.texts import Texts

Columns = dict[str, np.ndarray]

SPANS_TYPE = "array<struct<start: long, end: long>>"

_ROWS_PER_BUFFER = 1 << 19
_ROWS_PER_BATCH = 1 << 16


def _buffer_parts(parts: Iterable[Columns]) -> Iterator[list[Columns]]:
    buffer, num_rows = [], 0
    for part in parts:
        buffer.append(part)
        num_rows += len(part["doc_id"])
        if num_rows >= _ROWS_PER_BUFFER:
            yield buffer
            buffer, num_rows = [], 0
    if num_rows:
        yield buffer


def mark_local_repeats(
    parts: Iterable[Columns], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Flag rows as ``settled`` if their buffer has the key with a smaller and a larger ``doc_id``.

    A flagged row is a known repeat and does not affect the result for other rows with its key.
    This limits skew: even a hot key sends its shuffle group the rows of at most two documents per
    buffer (about half a million rows).
    """
    for buffer in _buffer_parts(parts):
        columns = {
            name: np.concatenate([part[name] for part in buffer]) for name in buffer[0]
        }
        order = np.argsort(columns[keys[0]])
        is_start = is_run_start(*(columns[key][order] for key in keys))
        starts = np.flatnonzero(is_start)
        group = is_start.cumsum() - 1
        ids = columns["doc_id"][order]
        min_ids = np.minimum.reduceat(ids, starts)
        max_ids = np.maximum.reduceat(ids, starts)
        is_local_repeat = np.empty(len(order), bool)
        is_local_repeat[order] = (min_ids[group] < ids) & (ids < max_ids[group])
        yield from pa.table(columns | {"settled": is_local_repeat}).to_batches(
            _ROWS_PER_BATCH
        )


def map_with_salt(
    texts: DataFrame, map_func: Callable[..., Iterator], schema: str
) -> DataFrame:
    """Apply ``map_func``, which must end in ``mark_local_repeats``, and add a ``salt`` column.

    The salt spreads known repeats across partitions and is null for rows that must be grouped by
    key. Texts are sorted first for determinism: a retried task must send every row to the same
    partition as the failed attempt.
    """
    sorted_texts = texts.sortWithinPartitions("doc_id")
    mapped = sorted_texts.mapInArrow(map_func, f"{schema}, settled boolean")
    return mapped.withColumn("salt", F.when(F.col("settled"), F.col("doc_id"))).drop(
        "settled"
    )


@dataclass(frozen=True)
class Spans:
    """Sorted, half-open spans within texts that are neither overlapping nor adjacent."""

    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def union(
        cls,
        text_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sizes: np.ndarray,
    ) -> Spans:
        """Merge the spans of each text, ignoring any that extend past its end."""
        offsets = counts_to_offsets(sizes + 1)
        in_bounds = ends <= sizes[text_idx]
        starts, ends = merge_spans(
            (offsets[text_idx] + starts)[in_bounds],
            (offsets[text_idx] + ends)[in_bounds],
        )
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        return cls(text_idx, starts - offsets[text_idx], ends - offsets[text_idx])

    def lists(self, num_texts: int) -> pa.ListArray:
        """Return the spans of each text as a ``SPANS_TYPE`` column."""
        offsets = counts_to_offsets(
            np.bincount(self.owner, minlength=num_texts)
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)

    def cut_from(self, texts: Texts) -> pa.BinaryArray:
        """Return the bytes of each text with the spans removed."""
        offsets = texts.bounds[self.owner]
        sizes = np.diff(texts.bounds)
        boundaries = np.column_stack(
            [offsets + self.starts, offsets + self.ends]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        remaining = texts.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        np.subtract.at(sizes, self.owner, self.ends - self.starts)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
            pa.py_buffer(remaining),
        ]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def total_length(spans: Column | str) -> Column:
    """Sum the span lengths in each row of a ``SPANS_TYPE`` column."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
