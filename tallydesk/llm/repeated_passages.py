"""Remove passages that already occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose differences take every value modulo a period. For any
two start positions of a passage, some shift smaller than the period puts both on the cover. Only
the short *anchors* that start on the cover (a fifth of all positions) are hashed and shuffled.
Anchors shared by multiple documents are then expanded to the full windows around them, which are
grouped by a 128-bit fingerprint. No pairwise join of occurrences is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, hash_windows
from tallydesk.llm.frames import select_texts_with_id
from tallydesk.llm.repeats import (
    SPANS_TYPE,
    Columns,
    Spans,
    map_with_salt,
    mark_local_repeats,
)
from tallydesk.llm.texts import Texts, Words, chunks
from tallydesk.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class AnchorConfig:
    """Minimum length of a repeated passage and the difference cover used to select anchors."""

    window_words: int = 50
    period: int = 31
    # A perfect difference set: each difference occurs exactly once.
    cover: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period or not set(self.cover) <= differences:
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )
        if self.period > self.window_words:
            raise ValueError("the period must not exceed the window")

    @property
    def anchor_words(self) -> int:
        """Maximum anchor length, in words, that fits in a window at every shift."""
        return self.window_words - self.period + 1


def _scope_hashes_by_text(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes + text_idx.view(np.uint64) * GOLDEN_RATIO_64


def _deduplicate_windows(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct window per text; duplicates get the same result."""
    return np.sort(
        np.unique(_scope_hashes_by_text(text_idx, hashes), return_index=True)[1]
    )


def _find_matching_windows(
    words: Words, width: int, positions: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and position of windows equal to one at their text's ``positions``."""
    text_idx, starts, hashes = words.windows(width)
    row = positions.value_parent_indices().to_numpy()
    position = positions.flatten().to_numpy()
    is_listed = np.zeros(len(words.hashes), bool)
    is_listed[(words.bounds[row] + position)[position < words.counts[row]]] = True
    keys = _scope_hashes_by_text(text_idx, hashes)
    matches = np.flatnonzero(pc.is_in(keys, pa.array(keys[is_listed[starts]])))
    return text_idx[matches], starts[matches] - words.bounds[text_idx[matches]]


def _extract_anchors(
    anchoring: AnchorConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    on_cover = np.isin(np.arange(anchoring.period), anchoring.cover)

    def extract_chunk_anchors(chunk: pa.RecordBatch) -> Columns:
        words = Texts.of(chunk["text"]).words()
        text_idx, starts, hashes = words.windows(anchoring.anchor_words)
        position = (starts - words.bounds[text_idx]).astype(np.int32)
        selected = np.flatnonzero(on_cover[position % anchoring.period])
        selected = selected[_deduplicate_windows(text_idx[selected], hashes[selected])]
        return {
            "key": hashes[selected].view(np.int64),
            "doc_id": chunk["doc_id"].to_numpy()[text_idx[selected]],
            "position": position[selected],
        }

    return mark_local_repeats(map(extract_chunk_anchors, chunks(batches)), "key")


def _expand_anchors(
    anchoring: AnchorConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    width = anchoring.window_words

    def extract_chunk_windows(chunk: pa.RecordBatch) -> Columns:
        words = Texts.of(chunk["text"]).words()
        text_idx, anchor = _find_matching_windows(
            words, anchoring.anchor_words, chunk["positions"]
        )
        low = np.maximum(anchor - anchoring.period + 1, 0)
        high = np.minimum(anchor, words.counts[text_idx] - width) + 1
        is_valid = low < high
        spans = Spans.union(
            text_idx[is_valid], low[is_valid], high[is_valid], words.counts
        )
        counts = spans.ends - spans.starts
        text_idx = np.repeat(spans.owner, counts)
        position = concat_ranges(spans.starts, counts)
        starts = words.bounds[text_idx] + position
        keys = hash_windows(words.hashes, width)[starts]
        selected = _deduplicate_windows(text_idx, keys)
        return {
            "key": keys[selected].view(np.int64),
            "check": hash_windows(mix64(~words.hashes), width)[starts[selected]].view(
                np.int64
            ),
            "doc_id": chunk["doc_id"].to_numpy()[text_idx[selected]],
            "position": position[selected].astype(np.int32),
        }

    return mark_local_repeats(
        map(extract_chunk_windows, chunks(batches)), "key", "check"
    )


def _remove_windows(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        text_idx, position = _find_matching_windows(words, width, chunk["positions"])
        duplicate_idx = np.flatnonzero(
            np.asarray(chunk["is_copy"]) & (words.counts >= width)
        )
        removed = Spans.union(
            np.concatenate([text_idx, duplicate_idx]),
            np.concatenate([position, np.zeros_like(duplicate_idx)]),
            np.concatenate([position + width, words.counts[duplicate_idx]]),
            words.counts,
        )
        # Remove each span of words together with its trailing whitespace.
        first_word = words.bounds[removed.owner]
        offset = texts.bounds[removed.owner]
        next_word = np.append(words.starts, len(texts.data))[first_word + removed.ends]
        ends = np.minimum(next_word, texts.bounds[removed.owner + 1])
        byte_spans = Spans(
            removed.owner,
            words.starts[first_word + removed.starts] - offset,
            ends - offset,
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": byte_spans.cut_from(texts).view(pa.string()),
                "n_words": words.counts,
                "removed": removed.lists(len(chunk)),
            }
        )


def _find_duplicate_doc_ids(texts: DataFrame) -> DataFrame:
    """Return the ids of documents that are exact duplicates of a document with a smaller id."""
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = digests.join(materialize(first_ids), "digest").filter(
        F.col("doc_id") > F.col("first_id")
    )
    return materialize(duplicates.select("doc_id").distinct())


def _filter_repeats(df: DataFrame, is_repeat: Column) -> DataFrame:
    return df.withColumn("found", F.col("salt").isNotNull() | is_repeat).filter("found")


def _collect_positions(df: DataFrame) -> DataFrame:
    """Collect distinct positions per document. Array size is bounded by its word count."""
    return df.groupBy("doc_id").agg(F.collect_set("position").alias("positions"))


def remove_repeated_passages(
    docs: DataFrame, anchoring: AnchorConfig = AnchorConfig()
) -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a smaller id.

    Returns, for each row, ``doc_id``, the remaining ``text`` with whitespace preserved, the input's
    ``n_words`` and the ``removed`` word spans. Windows are matched against the original input, and
    repeats within a single document are kept. Null text becomes empty. Rows with a null id are
    dropped. Rows that share an id are treated as copies of one document and have the same spans
    removed. Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    texts = select_texts_with_id(docs)
    duplicate_ids = _find_duplicate_doc_ids(texts)

    anchors = map_with_salt(
        texts.join(duplicate_ids, "doc_id", "left_anti"),
        partial(_extract_anchors, anchoring),
        "key long, doc_id long, position int",
    )
    key_window = Window.partitionBy("key", "salt")
    in_multiple_docs = F.min("doc_id").over(key_window) < F.max("doc_id").over(
        key_window
    )
    shared_anchors = _filter_repeats(anchors, in_multiple_docs)

    windows = map_with_salt(
        texts.join(_collect_positions(shared_anchors), "doc_id"),
        partial(_expand_anchors, anchoring),
        "key long, check long, doc_id long, position int",
    )
    first_id = F.min("doc_id").over(Window.partitionBy("key", "check", "salt"))
    repeated_windows = _filter_repeats(windows, first_id < F.col("doc_id"))

    return (
        texts.join(_collect_positions(repeated_windows), "doc_id", "left")
        .join(duplicate_ids.withColumn("is_copy", F.lit(True)), "doc_id", "left")
        .fillna({"is_copy": False})
        .mapInArrow(
            partial(_remove_windows, anchoring.window_words),
            f"doc_id long, text string, n_words long, removed {SPANS_TYPE}",
        )
    )
