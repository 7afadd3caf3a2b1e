"""Tests for pivot selection and spelling groups against brute force. All words are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tallydesk.llm.pivotal_grams import select_min_weight_disjoint_grams
from tallydesk.llm.spelling_variants import (
    SpellingConfig,
    find_candidate_pairs,
    group_spellings,
    extract_words,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, table, with_conflicting_columns


def is_one_edit_apart(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def reference_groups(counts: dict, config: SpellingConfig) -> list[tuple]:
    words = [w for w, n in counts.items() if len(w) >= config.min_length and n >= 2]
    neighbours = {
        a: sorted((-counts[b], b) for b in words if is_one_edit_apart(a, b))
        for a in words
    }
    parents = {
        a: neighbours[a][0][1]
        for a in words
        if neighbours[a] and -neighbours[a][0][0] >= 10 * counts[a]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word in words
        for parent in [parents.get(word)]
    ]


def make_occurrences(spark, counts: dict):
    return with_conflicting_columns(
        table(spark, zip([None, *Counter(counts).elements()]), "word string")
    )


@pytest.mark.parametrize("count", [2, 3])
def test_pivots_are_min_weight_disjoint_bigrams(count):
    rng = np.random.default_rng(count)
    positions = rng.integers(1, 4, (200, 2 * count - 1)).cumsum(axis=1)
    weights = rng.integers(1, 9, positions.shape)
    pivots = select_min_weight_disjoint_grams(positions, weights, count)
    for row_positions, row_weights, row_pivots in zip(
        positions, weights, pivots, strict=True
    ):
        candidates = [
            list(indices)
            for indices in combinations(range(len(row_positions)), count)
            if all(
                row_positions[b] - row_positions[a] >= 2 for a, b in pairwise(indices)
            )
        ]
        assert row_pivots.tolist() in candidates
        assert row_weights[row_pivots].sum() == min(
            row_weights[indices].sum() for indices in candidates
        )


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCLAIRÉS, shorts x1Letters_ÿÿÿÿÿÿÿĀab"),
        (None, "É" * 100_000),
        (2, None),
        (3, ""),
    ]
    assert_same_rows(
        extract_words(with_conflicting_columns(make_documents(spark, rows))),
        [(1, "ÉclairÉs"), (1, "letters"), (1, "ÿÿÿÿÿÿÿ"), (None, "É" * 100_000)],
    )


def test_preferred_forms_require_10x_frequency_and_resolve_to_root(spark):
    counts = {
        "kalomine": 200,
        "kalomime": 20,
        "kaloime": 2,
        "kalomimex": 3,
        "kalomie": 1,
    }
    counts |= {"sutravi": 2, "sutravé": 20, "sutravz": 20, "sutrav": 900}
    assert_same_rows(
        group_spellings(make_occurrences(spark, counts)),
        [
            ("kalomine", None, "kalomine", 200, 1, None),
            ("kalomime", "kalomine", "kalomine", 20, 3, 200),
            ("kaloime", "kalomime", "kalomine", 2, 1, 20),
            ("kalomimex", None, "kalomimex", 3, 1, None),
            ("sutravi", "sutravz", "sutravz", 2, 2, 20),
            ("sutravé", None, "sutravé", 20, 2, None),
            ("sutravz", None, "sutravz", 20, 2, None),
        ],
    )


@pytest.mark.parametrize(
    "letters, crowd", [("aaab", 64), ("abé😀", 8), ("abcdefghijk", 1000)]
)
def test_groups_match_brute_force(spark, letters, crowd):
    rng = random.Random(letters)
    words = [
        "".join(rng.choices(letters, k=k)) for k in [*range(3, 20), 199, 200, 300] * 3
    ]
    for _ in range(900):
        word = rng.choice(words)
        pos = rng.randrange(len(word) + 1)
        words.append(
            word[:pos] + rng.choice([*letters, ""]) + word[pos + rng.randrange(2) :]
        )
    counts = {word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in words}
    config = SpellingConfig(min_length=4, crowd=crowd)
    groups_df = group_spellings(make_occurrences(spark, counts), config)
    assert_same_rows(groups_df, reference_groups(counts, config))


def test_long_words_are_compared_without_truncation(spark):
    half = "é" * 100_000
    counts = {
        half * 2: 20,
        f"{half}a{half}": 2,
        f"{half}ab{half}": 2,
        half * 2 + "é": 2,
    }
    assert_same_rows(
        group_spellings(make_occurrences(spark, counts)),
        reference_groups(counts, SpellingConfig()),
    )


def test_long_common_prefix_produces_few_candidate_pairs(spark):
    rng = random.Random(1)
    words = {
        "kalominesu" + "".join(rng.choices("abcdefghijklmnop", k=8))
        for _ in range(60_000)
    }
    vocabulary = table(spark, [(word, 2) for word in words], "word string, n long")
    assert find_candidate_pairs(vocabulary, crowd=16).count() < 5 * len(words)


def test_empty_input_returns_no_groups(spark):
    assert group_spellings(extract_words(make_documents(spark, []))).collect() == []
