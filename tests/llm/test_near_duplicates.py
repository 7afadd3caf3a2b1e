"""Tests for ProbMinHash estimates, and for near-duplicate clusters against brute force."""

from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import near_duplicates, prefix_filter
from tallydesk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tallydesk.llm.probminhash import (
    BagOverlapIndex,
    ShingleBags,
    probability_jaccard,
    signatures,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    words,
)

REPETITIVE_TEXTS = st.lists(st.sampled_from("ab"), max_size=40).map(" ".join)


def make_shingles(*texts: str) -> ShingleBags:
    return ShingleBags.of(pa.array(texts), 5)


def collect_duplicate_classes(spark, texts: dict, **options) -> dict:
    docs = with_conflicting_columns(make_documents(spark, texts.items()))
    return dict(find_duplicate_clusters(docs, SimilarityConfig(**options)).collect())


@settings(deadline=None)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
def test_probability_jaccard_matches_reference(a, b):
    expected = plain.probability_jaccard(plain.shingles(a), plain.shingles(b))
    assert probability_jaccard(*make_shingles(a, b).bags()) == pytest.approx(
        float(expected)
    )


@settings(deadline=None)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
def test_weighted_overlap_gives_upper_bound_on_similarity(a, b):
    bags = make_shingles(a, "unrelated", b).bags()
    exact_similarity = probability_jaccard(bags[0], bags[2])
    candidates = BagOverlapIndex(bags).within_reach(
        0, np.array([1, 2]), exact_similarity - 1e-9
    )
    assert candidates.tolist() == ([2] if exact_similarity else [])


def test_signatures_estimate_weighted_similarity():
    repeated_phrase = prose(1, 10) + " "
    body = prose(2, 60)
    shingles = make_shingles(repeated_phrase * 2 + body, repeated_phrase * 20 + body)
    left, right = signatures(shingles, 4000)
    exact_similarity = probability_jaccard(*shingles.bags())
    assert exact_similarity < 0.6
    assert (left == right).mean() == pytest.approx(exact_similarity, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = ["", "one", prose(1, 30), prose(2, 20_000)]
    batched = signatures(make_shingles(*texts), 160)
    assert batched.tolist() == [
        signatures(make_shingles(text), 160)[0].tolist() for text in texts
    ]


@pytest.mark.parametrize("block_documents", [1024, 3])
def test_clusters_match_brute_force(spark, block_documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 60_000),
        apply_random_edits(prose(1, 60_000), 1, 50),
    ]
    texts += [apply_random_edits(prose(n % 3, 150), n, n % 5) for n in range(45)]
    texts += [" ".join(words(7, 400)[8 * n : 8 * n + 100]) for n in range(12)]
    texts += [f"{prose(8, 100)} {prose(100 + n, 20)}" for n in range(15)]
    texts += [prose(2, 150).replace(" ", "\n")]
    texts_by_id = {(37 * n) % 101 - 5: text for n, text in enumerate(texts)}
    actual = collect_duplicate_classes(
        spark, texts_by_id, block_documents=block_documents
    )
    assert actual == plain.duplicate_classes(texts_by_id)


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: prose(1, 104), 2: prose(1, 84), 3: prose(2, 104), 4: prose(2, 83)}
    assert collect_duplicate_classes(spark, texts) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_finds_duplicates_across_blocks_of_oversized_bucket(spark):
    # With a single register, the heavily weighted prefix hashes all texts to the same bucket.
    repeated_prefix = "la " * 20_000
    texts = {n: f"{repeated_prefix}{prose(n // 2, 30)} end{n}" for n in range(16)}
    actual = collect_duplicate_classes(
        spark, texts, threshold=0.9995, bands=1, band_size=1, block_documents=2
    )
    assert actual == {n: n - n % 2 for n in texts}


def test_shared_boilerplate_does_not_trigger_cross_block_comparisons(
    spark, monkeypatch
):
    monkeypatch.delattr(prefix_filter, "_tiles_across_blocks")
    texts = {n: f"{prose(1000, 100)} {prose(n, 40)}" for n in range(200)}
    assert collect_duplicate_classes(spark, texts, block_documents=8) == {
        n: n for n in texts
    }


def test_comparisons_grow_linearly_on_templated_texts(spark, monkeypatch):
    original_merges = near_duplicates._merges
    comparison_counts = {150: 0, 600: 0}

    def count_and_merge(tiled_df, *args):
        for _, tile in groupby(sorted(tiled_df.collect()), lambda row: row.tile):
            for a, b in combinations(tile, 2):
                comparison_counts[a.doc_id // 1000] += (a.left and b.right) or (
                    b.left and a.right
                )
        return original_merges(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_merges", count_and_merge)
    ids = [1000 * size + n for size in comparison_counts for n in range(size)]
    texts = {n: f"{prose(n // 1000, 100)} own{n} {prose(n, 19)}" for n in ids}
    assert collect_duplicate_classes(spark, texts) == {n: n for n in texts}
    assert all(count < 15 * size for size, count in comparison_counts.items())


def test_prefix_filter_finds_all_matches_in_short_and_long_posting_lists(spark):
    # Use a single register, a heavily weighted prefix and a first document with no matches.
    repeated_prefix = "la " * 3000
    texts = [prose(99, 60), prose(1, 40)]
    texts += [f"{prose(1, 40)} {prose(100 + n, 3 + 3 * n)}" for n in range(12)]
    texts += [apply_random_edits(prose(2 + n % 2, 40), n, n % 4) for n in range(24)]
    texts += [" ".join(words(7, 200)[9 * n : 9 * n + 30]) for n in range(10)]
    texts_by_id = {n: repeated_prefix + text for n, text in enumerate(texts)}
    actual = collect_duplicate_classes(
        spark, texts_by_id, threshold=0.99, bands=1, band_size=1, crowd=4
    )
    expected = plain.duplicate_classes(texts_by_id, threshold="0.99")
    assert actual == expected and 5 < len(set(expected.values())) < 30


def test_keeps_one_row_per_cluster(spark):
    text_a, text_b = prose(1, 200), prose(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_b),
        (9, text_b),
        (7, apply_random_edits(text_a, 1, 1)),
        (8, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (5, text_a),
        (8, None),
        (9, text_b),
    ]
