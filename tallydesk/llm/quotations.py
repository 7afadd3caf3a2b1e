"""Case- and punctuation-insensitive tokenization, and approximate passage matching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.arrays import concat_ranges, hash_windows
from tallydesk.llm.texts import Texts, Words

# Half-open code point ranges. Symbols: Latin-1 punctuation, general punctuation and symbols,
# and CJK punctuation.
_SYMBOL_RANGES = [
    (0x80, 0xC0),
    (0x2000, 0x3040),
    (0xFF00, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF5B, 0xFF66),
]
# Scripts written without spaces: Thai to Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
]
_UNSPACED_SCRIPT_RANGES += [(0x20000, 0x40000)]


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.searchsorted(np.ravel(ranges), code_points, side="right") % 2 == 1


def tokenize_normalized(column: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric runs, or single characters in scripts without spaces."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    is_non_ascii = data >= 0x80
    in_word = (
        is_non_ascii
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    starts = np.flatnonzero(data >= 0xC0)
    code_points = np.frombuffer(
        data[is_non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    is_symbol = _in_ranges(code_points, _SYMBOL_RANGES)
    is_unspaced = _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
    in_word[concat_ranges(starts[is_symbol], byte_lengths[is_symbol])] = False
    return texts.words(
        in_word,
        np.concatenate([starts[is_unspaced], (starts + byte_lengths)[is_unspaced]]),
    )


class PassageIndex:
    """Shingle index over one text's word hashes, reusable across queries."""

    def __init__(self, words: np.ndarray, shingle_words: int) -> None:
        self._words = words
        self._shingle_words = shingle_words
        self._by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _occurrences(
        self, query_shingles: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match positions, ascending within each query shingle, and counts per shingle."""
        if width not in self._by_width:
            shingles = hash_windows(self._words, width)
            order = np.argsort(shingles, kind="stable")
            self._by_width[width] = shingles[order], order
        shingles, order = self._by_width[width]
        first_idx = np.searchsorted(shingles, query_shingles)
        counts = np.searchsorted(shingles, query_shingles, side="right") - first_idx
        return order[concat_ranges(first_idx, counts)], counts

    def best(self, query: np.ndarray) -> tuple[float, int, int]:
        """Return the similarity, word offset and length of the earliest best match for ``query``.

        Passages have the query's length unless clipped by the text boundaries. The score is the
        weighted Jaccard similarity of the shingle counts. An occurrence contributes to the range of
        start offsets whose passages include it, unless earlier occurrences in the passage already
        reach the query's count for that shingle. The best start is an endpoint of such a range, so
        the cost scales only with the number of occurrences, even in repetitive text.
        """
        width = min(self._shingle_words, len(query))
        query_shingles, query_counts = np.unique_counts(hash_windows(query, width))
        positions, match_counts = self._occurrences(query_shingles, width)
        if not len(positions):
            return 0.0, 0, 0
        num_shingles = query_counts.sum()
        max_matches = np.repeat(query_counts, match_counts)
        range_starts = positions - num_shingles + 1
        excess = np.flatnonzero(concat_ranges(0, match_counts) >= max_matches)
        range_starts[excess] = np.maximum(
            range_starts[excess], positions[excess - max_matches[excess]] + 1
        )

        candidate_starts = np.sort(np.concatenate([range_starts, positions]))
        num_started = np.searchsorted(
            np.sort(range_starts), candidate_starts, side="right"
        )
        intersection = num_started - np.searchsorted(
            np.sort(positions), candidate_starts
        )
        clipped_starts = np.maximum(candidate_starts, 0)
        lengths = (
            np.minimum(candidate_starts + len(query), len(self._words)) - clipped_starts
        )
        similarity = intersection / (lengths - width + 1 + num_shingles - intersection)
        best_idx = similarity.argmax()
        return (
            float(similarity[best_idx]),
            int(clipped_starts[best_idx]),
            int(lengths[best_idx]),
        )
