"""Property-based tests that the three exact indexes miss no matches. All words are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallydesk.llm.cover_tree import CoverTree
from tallydesk.llm.pivotal_grams import NUM_BUCKETS, GramFrequencyOrder
from tallydesk.llm.subspaces import Subspaces
from tallydesk.llm.vectors import directions

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

LETTERS = "abé"
GRAM_ORDERS = [
    GramFrequencyOrder(np.random.default_rng(n).integers(0, n, NUM_BUCKETS))
    for n in (1, 2, 1000)
]


def vector_arrays(dimensions: int, max_abs: int):
    shapes = st.tuples(st.integers(1, 30), st.just(dimensions))
    return arrays(np.int64, shapes, elements=st.integers(-max_abs, max_abs))


@many_examples
@given(
    st.data(), st.integers(1, 4), st.sampled_from([1, 3, 256, 10**8]), st.integers(1, 4)
)
def test_cover_tree_finds_top_k_in_each_score_range(
    data, dimensions, max_abs, leaf_size
):
    vectors, queries = (data.draw(vector_arrays(dimensions, max_abs)) for _ in range(2))
    scores = queries @ vectors.T
    # Use actual scores as range endpoints to expose pruning bounds that are too tight.
    endpoints = data.draw(
        arrays(int, (2, 2), elements=st.integers(0, len(vectors) - 1))
    )
    low = scores[:, endpoints].min(axis=2)
    high = scores[:, endpoints].max(axis=2)

    def is_eligible(query_indices, rows):
        return (query_indices[:, None] + rows) % 3 > 0

    tree = CoverTree(vectors.astype(float), leaf_size)
    result = tree.search(queries.astype(float), low, high, 3, is_eligible)
    for (query, window), rows in zip(np.ndindex(low.shape), result.rows, strict=True):
        candidates = [
            (-score, row)
            for row, score in enumerate(scores[query])
            if low[query, window] <= score <= high[query, window] and (query + row) % 3
        ]
        assert rows[rows >= 0].tolist() == [row for _, row in sorted(candidates)[:3]]


def single_edit_variants(word: str) -> list[str]:
    variants = {
        word[:i] + inserted + word[i + num_deleted :]
        for i in range(len(word) + 1)
        for inserted in ["", *LETTERS]
        for num_deleted in (0, 1)
    }
    return sorted(variants - {word})


@many_examples
@given(
    st.text(LETTERS, min_size=1, max_size=12),
    st.integers(1, 6),
    st.sampled_from(GRAM_ORDERS),
)
def test_pivotal_grams_match_all_single_edits_including_periodic_words(
    stem, repeats, order
):
    word = (stem * repeats).ljust(5, LETTERS[0])
    words = [word, *single_edit_variants(word)]
    pivots, prefixes, last = order.signatures(pa.array(words))
    pivots, prefixes = pivots.lists().to_pylist(), prefixes.lists().to_pylist()

    def is_match(a: int, b: int) -> bool:
        allowed_shifts = 0, len(words[a]) - len(words[b])
        return last[a] <= last[b] and any(
            pivot["gram"] == gram["gram"]
            and pivot["position"] - gram["position"] in allowed_shifts
            for pivot in pivots[a]
            for gram in prefixes[b]
        )

    assert [
        words[n] for n in range(1, len(words)) if not (is_match(0, n) or is_match(n, 0))
    ] == []


@many_examples
@given(
    st.data(),
    st.integers(1, 20),
    st.integers(1, 8),
    st.sampled_from([-1, 0, 0.5, 0.93, 1]),
)
def test_range_join_is_complete_and_unique_per_block(
    data, dimensions, block_size, threshold
):
    vectors = data.draw(vector_arrays(dimensions, 3)).astype(float)
    vectors[~vectors.any(axis=1), 0] = 1
    units = directions(vectors)
    subspaces = Subspaces(dimensions, block_size, threshold)
    all_rows = np.arange(len(units))
    candidates = set()
    for points in subspaces.rotate(units).astype(np.float32).swapaxes(0, 1):
        pairs = [
            tuple(sorted((left[a], right[b])))
            for left, right, is_close in subspaces.range_join(
                points, all_rows, all_rows, True
            )
            for a, b in np.argwhere(is_close)
        ]
        assert len(pairs) == len(set(pairs))
        candidates.update(pairs)
    expected = {
        (a, b) for a, b in combinations(all_rows, 2) if units[a] @ units[b] >= threshold
    }
    assert expected <= candidates
