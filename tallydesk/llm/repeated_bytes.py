"""Byte-level substring deduplication across the corpus using sharded suffix sorting.

Equal substrings must land in the same shard, wherever they occur in the corpus. Each substring is
therefore keyed by its *minimizer*, the fixed-length window within it that has the smallest hash.
Consecutive substrings with the same minimizer are shuffled together as a *segment*.

Segments are first grouped by fingerprint only. Identical segments are deduplicated, keeping the
earliest, and a minimizer left with a single segment needs no further comparison. The bytes of all
other segments are loaded into shards and suffix-sorted, so that equal substrings appear as
adjacent suffixes with a long common prefix.

Periodic text can produce up to one segment per byte. Each task detects these repeats locally and
emits each run of them as a single segment of arbitrary length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_doubling_shifts,
    merge_spans,
    mix64,
    is_run_start,
    concat_ranges,
    run_start_indices,
    hash_spans,
    hash_windows,
)
from tallydesk.llm.frames import select_texts_with_id
from tallydesk.llm.induced_sort import POSITION, SHARED, iter_sorted_suffixes
from tallydesk.llm.rank_queue import SpillConfig, create_shared_spill
from tallydesk.llm.repeats import (
    SPANS_TYPE,
    Columns,
    Spans,
    map_with_salt,
    mark_local_repeats,
)
from tallydesk.llm.texts import CHUNK_BYTES, Texts, chunks
from tallydesk.operators.picking import top_n_per_key
from tallydesk.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_REPEATS_SCHEMA = "doc_id long, start int, strings int"
_SEGMENTS_SCHEMA = f"key long, check long, {_REPEATS_SCHEMA}, run boolean"
_SUBSTRINGS_PER_BATCH = 1 << 15
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = range(3)


@dataclass(frozen=True)
class ShardingConfig:
    """The minimum match length, plus tuning parameters that do not affect the result.

    A minimizer is *skewed* if it has ``crowded_pieces`` distinct segments in a ``probe_share``
    sample of the documents, or proportionally more in the full corpus, as happens inside a very
    common line. Its substrings are then keyed individually to distribute them evenly. A shard that
    exceeds ``queue_tuples`` spills to the shared scratch space.
    """

    match_bytes: int = 100
    minimizer_bytes: int = 32
    shard_bytes: int = 3 << 20
    queue_tuples: int = 2 << 20
    probe_share: float = 0.02
    crowded_pieces: int = 100

    def __post_init__(self) -> None:
        if not 8 < self.minimizer_bytes <= self.match_bytes < np.iinfo(np.int16).max:
            raise ValueError(
                "lengths must satisfy 8 < minimizer_bytes <= match_bytes < 32767"
            )


def _find_minimizer_positions(data: np.ndarray, sharding: ShardingConfig) -> np.ndarray:
    """Return the offset of the leftmost minimizer for the substring starting at each byte."""
    padded = np.concatenate([data, np.zeros(sharding.match_bytes, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 8, "<u8", padded, strides=1)
    num_candidates = sharding.match_bytes - sharding.minimizer_bytes + 1
    positions = np.empty(len(data), np.uint32)
    for offset in range(0, len(data), _SUBSTRINGS_PER_BATCH):
        block = uint64_windows[
            offset : offset + _SUBSTRINGS_PER_BATCH + sharding.match_bytes - 8
        ].copy()
        hashes = hash_windows(block, sharding.minimizer_bytes, covered=8)
        # Pack the position into the low 32 bits so that the minimum hash also gives its offset.
        hashes.view("<u4")[::2] = np.arange(
            offset, offset + len(hashes), dtype=np.uint32
        )
        for shift in iter_doubling_shifts(1, num_candidates):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
        positions[offset : offset + _SUBSTRINGS_PER_BATCH] = hashes.view("<u4")[::2]
    return positions


def _iter_overlapping_chunks(
    batches: Batches, overlap: int
) -> Iterator[tuple[np.ndarray, Texts, int]]:
    """Yield ids, texts and their document offset, splitting long texts into overlapping chunks."""
    for chunk in chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        texts = Texts.of(chunk["text"])
        last_text = texts.data[texts.bounds[-2] :]
        bounds = np.minimum(texts.bounds, texts.bounds[-2] + CHUNK_BYTES + overlap)
        yield doc_ids, Texts(texts.data[: bounds[-1]], bounds), 0
        for offset in range(CHUNK_BYTES, len(last_text) - overlap, CHUNK_BYTES):
            part = last_text[offset : offset + CHUNK_BYTES + overlap]
            yield doc_ids[-1:], Texts(part, np.array([0, len(part)])), offset


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _SUBSTRINGS_PER_BATCH):
        batch_slice = slice(offset, offset + _SUBSTRINGS_PER_BATCH)
        hashes[batch_slice] = hash_spans(data, starts[batch_slice], ends[batch_slice])
    return hashes


def _extract_segments(
    sharding: ShardingConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    length = sharding.match_bytes

    def extract_chunk_segments(
        doc_ids: np.ndarray, texts: Texts, offset: int
    ) -> Columns:
        minimizer_positions = _find_minimizer_positions(texts.data, sharding)
        start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
        is_boundary = np.append(is_run_start(minimizer_positions), True)
        is_boundary[texts.bounds] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(texts.bounds, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] < start_limits[text_idx]
        text_idx = text_idx[is_valid]
        start = bounds[:-1][is_valid]
        num_substrings = np.diff(bounds)[is_valid]
        fingerprint = _fingerprints(
            texts.data, start, start + num_substrings + length - 1
        )

        is_repeat = np.ones(len(fingerprint), bool)
        is_repeat[
            np.unique(
                fingerprint + text_idx.view(np.uint64) * GOLDEN_RATIO_64,
                return_index=True,
            )[1]
        ] = False
        heads = np.flatnonzero(~is_repeat | is_run_start(is_repeat))
        text_idx = text_idx[heads]
        start = start[heads]
        fingerprint = fingerprint[heads]
        is_run = is_repeat[heads]
        minimizer_start = minimizer_positions[start].astype(np.int64)
        key = _fingerprints(
            texts.data, minimizer_start, minimizer_start + sharding.minimizer_bytes
        )
        start += offset - texts.bounds[text_idx]
        # A run of known repeats needs no comparison, so it gets a unique key based on its location.
        location = doc_ids[text_idx[is_run]].view(np.uint64) * GOLDEN_RATIO_64 + start[
            is_run
        ].view(np.uint64)
        key[is_run] = fingerprint[is_run] = mix64(location)
        return {
            "key": key.view(np.int64),
            "check": fingerprint.view(np.int64),
            "doc_id": doc_ids[text_idx],
            "start": start.astype(np.int32),
            "strings": np.add.reduceat(num_substrings, heads).astype(np.int32),
            "run": is_run,
        }

    return mark_local_repeats(
        starmap(extract_chunk_segments, _iter_overlapping_chunks(batches, length - 1)),
        "check",
        "key",
    )


def _find_skewed_minimizers(texts: DataFrame, sharding: ShardingConfig) -> DataFrame:
    segments = map_with_salt(
        texts.sample(sharding.probe_share, seed=0),
        partial(_extract_segments, sharding),
        _SEGMENTS_SCHEMA,
    )
    is_skewed = (F.count_distinct("check") >= sharding.crowded_pieces).alias("crowded")
    return materialize(segments.groupBy("key").agg(is_skewed).filter("crowded"))


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split key-sorted segments into shards, keeping all rows for a key in the same shard."""
    buffered, buffered_bytes = [], 0
    for chunk in chunks(batches, min(shard_bytes, CHUNK_BYTES)):
        if buffered_bytes >= shard_bytes:
            num_same_key = int(
                np.sum(chunk["key"].to_numpy() == buffered[-1]["key"][-1].as_py())
            )
            if num_same_key < len(chunk):
                yield pa.concat_batches([*buffered, chunk[:num_same_key]])
                buffered = []
                buffered_bytes = 0
                chunk = chunk[num_same_key:]
        buffered.append(chunk)
        buffered_bytes += chunk["text"].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def _find_duplicate_substrings(
    segments: Texts, length: int, spill: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of every non-unique substring and a group id shared by equal substrings."""
    symbols = np.insert(
        segments.data.astype(np.uint16) + _FIRST_BYTE, segments.bounds[1:], _SEPARATOR
    )
    symbols[-1] = _TERMINATOR
    segment_starts = segments.bounds[:-1] + np.arange(len(segments.bounds) - 1)
    is_substring_start = np.zeros(len(symbols), bool)
    is_substring_start[
        concat_ranges(
            segment_starts, np.maximum(np.diff(segments.bounds) - length + 1, 0)
        )
    ] = True
    positions, group_start_masks = [], []
    for block in iter_sorted_suffixes(symbols, length, spill):
        substring_rows = np.flatnonzero(is_substring_start[block[:, POSITION]])
        positions.append(block[substring_rows, POSITION])
        group_start_masks.append(block[substring_rows, SHARED] < length)
    is_group_start = np.concatenate(group_start_masks)
    is_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
    duplicate_positions = np.concatenate(positions)[is_duplicate]
    separators_before = (
        np.searchsorted(segment_starts, duplicate_positions, side="right") - 1
    )
    return (
        duplicate_positions - separators_before,
        is_group_start[is_duplicate].cumsum(),
    )


def _find_shard_repeats(
    sharding: ShardingConfig, spill: SpillConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, sharding.shard_bytes):
        segments = Texts.of(shard["text"])
        segment_doc_ids = shard["doc_id"].to_numpy()
        offset_deltas = shard["start"].to_numpy() - segments.bounds[:-1]
        positions, group_ids = _find_duplicate_substrings(
            segments, sharding.match_bytes, spill
        )
        segment_idx = np.searchsorted(segments.bounds, positions, side="right") - 1
        doc_ids = segment_doc_ids[segment_idx]
        start = positions + offset_deltas[segment_idx]
        order = np.lexsort((start, doc_ids, group_ids))
        first_idx = order[run_start_indices(is_run_start(group_ids))]
        repeat_positions = positions[
            (doc_ids != doc_ids[first_idx]) | (start != start[first_idx])
        ]
        span_start, span_end = merge_spans(repeat_positions, repeat_positions + 1)
        segment_idx = np.searchsorted(segments.bounds, span_start, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": segment_doc_ids[segment_idx],
                "start": (span_start + offset_deltas[segment_idx]).astype(np.int32),
                "strings": (span_end - span_start).astype(np.int32),
            }
        )


def _merge_overlapping_segments(
    length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Merge segments with overlapping byte ranges within each sorted batch."""
    for batch in batches:
        doc_ids, start, num_substrings = (
            column.to_numpy().astype(np.int64) for column in batch.columns
        )
        is_doc_start = is_run_start(doc_ids)
        start += (is_doc_start.cumsum() - 1) << 32
        span_start, span_end = merge_spans(start, start + num_substrings + length - 1)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[is_doc_start][span_start >> 32],
                "start": span_start.astype(np.int32),
                "strings": (span_end - span_start - length + 1).astype(np.int32),
            }
        )


def _remove_byte_spans(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts = Texts.of(chunk["text"])
        byte_lengths = np.diff(texts.bounds)
        text_idx = chunk["pieces"].value_parent_indices().to_numpy()
        start, num_substrings = map(np.asarray, chunk["pieces"].flatten().flatten())
        removed_spans = Spans.union(
            text_idx, start, start + num_substrings + length - 1, byte_lengths
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": removed_spans.cut_from(texts),
                "n_bytes": byte_lengths,
                "removed": removed_spans.lists(len(chunk)),
            }
        )


def _find_candidate_segments(texts: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Return segments sharing a ``key`` with a different one, plus duplicates with a null key."""
    segments = (
        map_with_salt(texts, partial(_extract_segments, sharding), _SEGMENTS_SCHEMA)
        .join(_find_skewed_minimizers(texts, sharding), "key", "left")
        .withColumns(
            {
                "folded": F.col("run") | F.col("salt").isNotNull(),
                "salt": F.coalesce("salt", F.when(F.col("crowded"), F.col("check"))),
            }
        )
    )
    key_window = (
        Window.partitionBy("key", "salt")
        .orderBy("check", "doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    dedup_window = Window.partitionBy("key", "salt", "check").orderBy("doc_id", "start")
    is_salted = F.col("salt").isNotNull()
    is_hot_key = (
        F.count("*").over(key_window) * sharding.probe_share >= sharding.crowded_pieces
    )
    flagged_segments = segments.withColumns(
        {
            "varied": is_salted
            | (F.min("check").over(key_window) < F.max("check").over(key_window)),
            "crowded": is_salted | is_hot_key,
            "folded": F.col("folded") | (F.rank().over(dedup_window) > 1),
        }
    )
    key = F.when(~F.col("folded"), F.col("key")).alias("key")
    candidates = flagged_segments.filter(F.col("varied") | F.col("folded"))
    return materialize(candidates.select(key, "crowded", "doc_id", "start", "strings"))


def _with_segment_text(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each segment's ``text``, collecting segments per document chunk to bound array size."""

    def with_text(segment: Column) -> Column:
        byte_length = segment["strings"] + length - 1
        return segment.withField(
            "text", F.substring("text", segment["start"] + 1, byte_length)
        )

    segments_by_chunk = segments.groupBy(
        "doc_id", F.floor(F.col("start") / CHUNK_BYTES).alias("stretch")
    ).agg(F.collect_set(F.struct("key", "start", "strings")).alias("pieces"))
    return (
        texts.join(segments_by_chunk, "doc_id")
        .select("doc_id", F.inline(F.transform("pieces", with_text)))
        .filter(F.length("text") >= length)
    )


def _find_single_substring_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Find all but each substring's first occurrence without shuffling them to one partition."""
    offset = F.col("shift")
    substring = F.substring("text", offset + 1, length)
    offsets = F.explode(F.sequence(F.lit(0), F.length("text") - length))
    substrings = materialize(
        segments.withColumn("shift", offsets).select(
            "doc_id",
            (F.col("start") + offset).alias("start"),
            *(
                F.xxhash64(F.lit(hash_col), substring).alias(hash_col)
                for hash_col in ("key", "check")
            ),
        )
    )
    location_cols = ["doc_id", "start"]
    first_occurrences = top_n_per_key(
        substrings, ["key", "check"], location_cols, 1, "number"
    )
    return substrings.join(first_occurrences, location_cols, "left_anti").select(
        *location_cols, F.lit(1).alias("strings")
    )


def remove_repeated_bytes(
    docs: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of length ``match_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap and are matched against the original input. Returns ``doc_id``, the
    ``kept`` bytes, the input's ``n_bytes`` and the ``removed`` spans for each row. A removal may
    split a multibyte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with a null id are dropped. Rows that share an id are
    treated as copies of one document and have the same spans removed. Texts are processed in
    bounded chunks and never truncated. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts_with_id(docs).withColumn("text", F.col("text").cast("binary"))
    candidates = _find_candidate_segments(texts, sharding)
    length = sharding.match_bytes
    is_duplicate = F.col("key").isNull()
    spill = create_shared_spill(docs.sparkSession, sharding.queue_tuples)
    repeats = (
        _with_segment_text(
            candidates.filter(~is_duplicate & ~F.col("crowded")), texts, length
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_find_shard_repeats, sharding, spill), _REPEATS_SCHEMA)
        .unionByName(candidates.filter(is_duplicate).drop("key", "crowded"))
    )
    skewed_segments = candidates.filter(~is_duplicate & F.col("crowded"))
    if not skewed_segments.isEmpty():
        skewed_texts = texts.join(
            materialize(skewed_segments.select("doc_id").distinct()), "doc_id"
        )
        skewed_repeats = _find_single_substring_repeats(
            _with_segment_text(skewed_segments, skewed_texts, length), length
        )
        repeats = repeats.unionByName(skewed_repeats)
    spans = (
        repeats.repartition("doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(partial(_merge_overlapping_segments, length), _REPEATS_SCHEMA)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "strings")).alias("pieces"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        partial(_remove_byte_spans, length),
        f"doc_id long, kept binary, n_bytes long, removed {SPANS_TYPE}",
    )
