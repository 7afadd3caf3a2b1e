"""Detect benchmark contamination in documents using SimHash windows and exact verification.

An item-sized window slides over every document, word by word. Where its SimHash is within a Hamming
radius of the item's, the candidate is verified by the weighted Jaccard similarity of the shingles.

Window sizes are item sizes rounded down to three significant bits, so that items of similar size
share them. An item is indexed by each of its own windows of that size, and also at the size of the
shortest quotation that can reach the threshold. A contiguous quotation therefore always has a
window at distance 0.

The corpus is scanned once, regardless of benchmark size. Windows with too many shingles absent from
the benchmark cannot be part of a match, and a Bloom filter drops them before the shuffle. The
remaining distinct fingerprints are compared with the item fingerprints in tiles, each of which
builds its own index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallydesk.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    concat_ranges,
    hash_windows,
)
from tallydesk.llm.bloom import BloomFilter
from tallydesk.llm.frames import select_texts_with_id
from tallydesk.llm.quotations import PassageIndex, tokenize_normalized
from tallydesk.llm.simhash import MAX_WINDOW, HammingIndex, window_fingerprints
from tallydesk.llm.texts import Words, chunks
from tallydesk.llm.tiles import map_tiles, assign_tiles
from tallydesk.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_LONG = pa.int64()
# A text with candidate windows produces one row with its text, and one per distinct fingerprint.
_WINDOW_SCHEMA = pa.schema(
    {
        "key": _LONG,
        "id": _LONG,
        "text": pa.string(),
        "words": _LONG,
        "size": _LONG,
        "print": _LONG,
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "item_id": _LONG,
        "similarity": pa.float64(),
        "first_word": _LONG,
        "n_words": _LONG,
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching passages to benchmark items.

    ``block_fingerprints`` limits the index size per task. ``filter_bytes`` limits the Bloom filter,
    the only benchmark data that is collected and broadcast. A saturated filter lets more windows
    into the shuffle but never drops a match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    block_fingerprints: int = 1 << 18
    filter_bytes: int = 32 << 20

    def width(self, n_words: int) -> int:
        """Return the number of words per shingle for a window or item of this size."""
        return min(self.shingle_words, n_words)


def get_window_size(n_words: int) -> int:
    """Return a window size of at least 80% of ``n_words``, up to the SimHash counter limit."""
    n_words = min(n_words, MAX_WINDOW)
    dropped_bits = max(n_words.bit_length() - 3, 0)
    return n_words >> dropped_bits << dropped_bits


def _get_indexed_window_sizes(n_words: int, matching: MatchConfig) -> tuple[int, int]:
    """Return the window sizes for a whole item and for its shortest excerpt that can match."""
    overlap = matching.width(n_words) - 1
    min_shingles = max(int(matching.threshold * (n_words - overlap)), 1)
    return get_window_size(n_words), get_window_size(min_shingles + overlap)


def _group_items_by_window_size(
    words: Words, matching: MatchConfig
) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.array(
        [_get_indexed_window_sizes(count, matching) for count in words.counts.tolist()]
    )
    for size in np.unique(sizes[sizes > 0]).tolist():
        yield size, np.flatnonzero((sizes == size).any(axis=1))


def _get_window_starts(words: Words, text_idx: np.ndarray, size: int) -> np.ndarray:
    return concat_ranges(words.bounds[text_idx], words.counts[text_idx] - size + 1)


def _extract_windows(
    chunk: pa.RecordBatch, words: Words, starts: dict[int, np.ndarray]
) -> Batches:
    """Yield rows for the windows of each size that begin at ``starts`` and end in the same text."""

    def build_batch(
        text_idx: np.ndarray, **values: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        values |= {"key": chunk["key"].take(text_idx), "words": words.counts[text_idx]}
        columns = [
            values.get(field.name, pa.nulls(len(text_idx), field.type))
            for field in _WINDOW_SCHEMA
        ]
        return pa.record_batch(columns, _WINDOW_SCHEMA)

    has_windows = np.zeros(len(chunk), bool)
    for size, start in starts.items():
        text_idx = np.searchsorted(words.bounds, start, side="right") - 1
        in_bounds = start + size <= words.bounds[text_idx + 1]
        text_idx, fingerprints = text_idx[in_bounds], window_fingerprints(
            words.hashes, start[in_bounds], size
        )
        _, unique_idx = np.unique(
            fingerprints + text_idx.view(np.uint64) * GOLDEN_RATIO_64, return_index=True
        )
        yield build_batch(
            text_idx[unique_idx],
            size=np.full(len(unique_idx), size),
            print=fingerprints[unique_idx].view(np.int64),
        )
        has_windows[text_idx] = True
    texts = chunk.filter(has_windows)
    yield build_batch(np.flatnonzero(has_windows), id=texts["id"], text=texts["text"])


def _extract_benchmark_windows(
    matching: MatchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize_normalized(chunk["text"])
        starts = {
            size: _get_window_starts(words, x, size)
            for size, x in _group_items_by_window_size(words, matching)
        }
        yield from _extract_windows(chunk, words, starts)


def _extract_benchmark_shingles(
    matching: MatchConfig, batches: Batches
) -> Iterator[np.ndarray]:
    for chunk in chunks(batches):
        words = tokenize_normalized(chunk["text"])
        items_by_width = {}
        for size, items in _group_items_by_window_size(words, matching):
            items_by_width.setdefault(matching.width(size), []).extend(items)
        for width, items in items_by_width.items():
            yield hash_windows(words.hashes, width)[
                _get_window_starts(words, np.unique(items), width)
            ]


def _min_shared_shingles(size: int, max_item_words: int, matching: MatchConfig) -> int:
    """Return the minimum number of shingles a window in a matching passage shares with the item."""
    overlap = matching.width(size) - 1
    mismatch_ratio = (1 - matching.threshold) / (1 + matching.threshold)
    # In a passage of many windows, some have at most twice their share of mismatched shingles.
    max_mismatches = round(
        (min(max_item_words, 2 * MAX_WINDOW) - overlap) * mismatch_ratio
    )
    return max(size - overlap - max_mismatches, 1)


def _extract_candidate_windows(
    shingles: BloomFilter,
    needed: dict[int, int],
    matching: MatchConfig,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    widths = set(map(matching.width, needed))
    for chunk in chunks(batches):
        words, starts = tokenize_normalized(chunk["text"]), {}
        hits = {
            width: shingles.members(hash_windows(words.hashes, width))
            for width in widths
        }
        for size, count in needed.items():
            # The windows containing a run of ``count`` filter hits start in one contiguous range.
            positions = hits[matching.width(size)]
            earliest = np.maximum(
                positions[count - 1 :] - size + matching.width(size), 0
            )
            latest = positions[: len(earliest)]
            if (fits_window := earliest <= latest).any():
                begins, ends = merge_spans(
                    earliest[fits_window], latest[fits_window] + 1
                )
                starts[size] = concat_ranges(begins, ends - begins)
        if starts:
            yield from _extract_windows(chunk, words, starts)


def _find_similar_fingerprints(radius: int, tile: pa.Table) -> pa.Table:
    fingerprints = np.asarray(tile["print"])
    indexed = fingerprints[np.asarray(tile["left"])]
    queries = fingerprints[np.asarray(tile["right"])]
    query, entry = HammingIndex(indexed.view(np.uint64), radius).search(
        queries.view(np.uint64)
    )
    size = pa.repeat(tile["size"][0], len(query))
    return pa.table({"size": size, "print": indexed[entry], "near": queries[query]})


def _find_candidate_pairs(
    item_windows: DataFrame, doc_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each ``item`` and text ``key`` with a pair of windows within the Hamming radius."""
    indexed = item_windows.dropna(subset="size").select(
        "size", "print", F.col("key").alias("item")
    )
    queries = doc_windows.dropna(subset="size").select("size", "print", "key")
    fingerprints = (
        indexed.unionByName(queries, allowMissingColumns=True)
        .groupBy("size", "print")
        .agg((F.count("item") > 0).alias("left"), (F.count("key") > 0).alias("right"))
    )
    groups = materialize(fingerprints).withColumn("group", F.col("size"))
    similar_pairs = map_tiles(
        assign_tiles(groups, "print", matching.block_fingerprints),
        partial(_find_similar_fingerprints, matching.radius),
        "size long, print long, near long",
    )
    item_hits = (
        similar_pairs.join(indexed, ["size", "print"])
        .select("size", "near", "item")
        .distinct()
    )
    candidates = item_hits.withColumnRenamed("near", "print").join(
        queries, ["size", "print"]
    )
    return candidates.select("item", "key").distinct()


def _verify_candidates(
    matching: MatchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield verified matches. Each document row must be followed by its candidate item rows."""
    doc_id = passage_index = None
    for chunk in chunks(batches):
        words = tokenize_normalized(chunk["text"])
        matches = []
        rows = chunk.drop_columns("text").to_pylist()
        for row, hashes in zip(
            rows, np.split(words.hashes, words.bounds[1:-1]), strict=True
        ):
            if not row["is_item"]:
                doc_id = row["id"]
                passage_index = PassageIndex(hashes, matching.shingle_words)
            elif (best := passage_index.best(hashes))[0] >= matching.threshold:
                matches.append(
                    dict(
                        zip(
                            _MATCH_SCHEMA.names, (doc_id, row["id"], *best), strict=True
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def _with_text_key(df: DataFrame, id_column: str) -> DataFrame:
    """Select ``id`` and ``text``, plus a hash ``key`` that distinguishes texts sharing an id."""
    texts = df.select(F.col(id_column).cast("long"), F.make_valid_utf8("text")).toDF(
        "id", "text"
    )
    return texts.withColumn("key", F.xxhash64("id", "text"))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best passage for each matching document and item, taking the earliest on ties.

    ``first_word`` and ``n_words`` count runs of letters and digits, and single characters in
    scripts without spaces. An item shorter than a shingle, even a single word, matches wherever
    its words appear consecutively. Texts and items are never truncated. Null and empty ones match
    nothing, and empty input returns no rows. Documents with a null id are dropped; items with a
    null id count as a single item. Duplicate rows have no effect, and other columns are ignored.
    Only texts that contain benchmark shingles are shuffled.
    """
    schema = from_arrow_schema(_WINDOW_SCHEMA)
    distinct_items = _with_text_key(benchmark, "item_id").distinct()
    item_windows = materialize(
        distinct_items.mapInArrow(partial(_extract_benchmark_windows, matching), schema)
    )
    items = item_windows.where(F.col("size").isNull()).select("key", "id", "text")
    # There are fewer than thirty window sizes to collect. Rows with a null size are the items.
    size_stats = (
        item_windows.groupBy("size").agg(F.max("words"), F.sum("words")).collect()
    )
    min_shared = {
        size: _min_shared_shingles(size, max_words, matching)
        for size, max_words, _ in size_stats
        if size
    }
    total_words = sum(total for size, _, total in size_stats if not size)
    extract_shingles = partial(_extract_benchmark_shingles, matching)
    bloom_filter = BloomFilter.build(
        items, extract_shingles, total_words, matching.filter_bytes
    )

    prefilter = partial(_extract_candidate_windows, bloom_filter, min_shared, matching)
    doc_windows = materialize(
        _with_text_key(select_texts_with_id(docs), "doc_id").mapInArrow(
            prefilter, schema
        )
    )
    texts = doc_windows.where(F.col("size").isNull()).select("key", "id", "text")
    candidates = _find_candidate_pairs(item_windows, doc_windows, matching)
    passages = (
        candidates.join(items.withColumnRenamed("key", "item"), "item")
        .unionByName(texts, allowMissingColumns=True)
        .select("key", F.col("item").isNotNull().alias("is_item"), "id", "text")
        .repartition("key")
        .sortWithinPartitions("key", "is_item")
        .mapInArrow(
            partial(_verify_candidates, matching), from_arrow_schema(_MATCH_SCHEMA)
        )
    )
    sort_key = F.struct(-F.col("similarity"), "first_word", "n_words")
    best_passage = F.min_by(
        F.struct("similarity", "first_word", "n_words"), sort_key
    ).alias("best")
    matches = materialize(passages.groupBy("doc_id", "item_id").agg(best_passage))
    return matches.select("doc_id", "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the most similar item, if any, per row with an id."""
    best_item = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    match_stats = (
        find_benchmark_matches(docs, benchmark, matching)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n"),
            best_item.alias("item_id"),
            F.max("similarity").alias("best"),
        )
    )
    return (
        select_texts_with_id(docs)
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.zeroifnull("n").alias("n_items"),
            "item_id",
            F.col("best").alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match an item, keeping all columns. Null-id rows are dropped unsearched."""
    matched_ids = find_benchmark_matches(docs, benchmark, matching).select("doc_id")
    return (
        docs.dropna(subset="doc_id")
        .join(matched_ids, "doc_id", "left_anti")
        .to(docs.schema)
    )
