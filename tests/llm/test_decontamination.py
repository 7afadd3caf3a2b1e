"""Test sliding SimHash, the Hamming index and benchmark matching against brute-force search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    get_window_size,
)
from tallydesk.llm.quotations import PassageIndex, tokenize_normalized
from tallydesk.llm.simhash import MAX_WINDOW, HammingIndex, SlidingSimHash
from tests.llm import corpora, plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    table,
    with_conflicting_columns,
)


def words(seed: int, count: int) -> list[str]:
    """Generate words without the Chinese syllable, which would be tokenized as a separate word."""
    return [word.replace("語", "언") for word in corpora.words(seed, count)]


def make_prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


BENCHMARK_ITEMS = {
    n: make_prose(500 + n, size) for n, size in enumerate([5, 13, 31, 59, 120, 700, 4])
}


def make_benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("size", [1, 2, 13, MAX_WINDOW])
def test_sliding_fingerprints_match_bitwise_majority_vote(size):
    features = np.random.default_rng(1).integers(0, 2**64, 1500, np.uint64)
    features[600:1000] = 2**64 - 1
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
    expected = np.packbits(2 * votes > size).view(np.uint64)
    assert SlidingSimHash(features).fingerprints(size).tolist() == expected.tolist()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    queries = np.tile(indexed, 20) ^ np.packbits(rng.random(4000 * 64) < 0.08).view(
        np.uint64
    )
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    actual = np.column_stack(HammingIndex(indexed, radius).search(queries))
    assert len(expected) and np.unique(actual, axis=0).tolist() == expected.tolist()


def test_large_index_uses_longer_keys_and_finds_each_pair_once():
    rng = np.random.default_rng(1)
    indexed = rng.integers(0, 2**64, 80_000, np.uint64)
    queries = indexed[:100] ^ np.packbits(rng.random(100 * 64) < 0.1).view(np.uint64)
    index = HammingIndex(indexed, 7)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= 7)
    assert sorted(np.column_stack(index.search(queries)).tolist()) == expected.tolist()
    assert index.key_blocks == 3


@settings(deadline=None)
@given(
    *(
        st.lists(st.sampled_from("aab"), min_size=1, max_size=n).map(" ".join)
        for n in (60, 15)
    )
)
def test_best_passage_similarity_matches_brute_force(text, item):
    text_hashes, item_hashes = (
        tokenize_normalized(pa.array([s])).hashes for s in (text, item)
    )
    assert PassageIndex(text_hashes, 5).best(item_hashes)[0] == plain.best_similarity(
        text, item
    )


def test_verifying_repetitive_text_uses_linear_memory():
    hashes = tokenize_normalized(pa.array(["0 " * 100_000])).hashes
    tracemalloc.start()
    best = PassageIndex(hashes, 5).best(hashes[:400])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert best == (1.0, 0, 400) and peak < 300 * len(hashes)


def test_finds_short_unspaced_and_repetitive_items_in_one_pass(spark):
    question = "下列哪一个城市是这个虚构国家的首都？"
    items = make_benchmark(
        spark, enumerate(["Who wrote Kalo Mine?", question, "0 " * 400, "Sutravi"])
    )
    texts = [
        "And who wrote 'Kalo Mine', then?",
        f"请回答：{question}答案见下页。",
        "0 " * 200_000,
    ]
    texts += ["(sutravi)", "Who wrote the Kalo Mine sutravis?", question[:9]]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, enumerate(texts))
    matches = find_benchmark_matches(
        docs.mapInArrow(count_rows, docs.schema), items
    ).collect()
    assert sorted(map(tuple, matches)) == [
        (0, 0, 1.0, 1, 4),
        (1, 1, 1.0, 3, 17),
        (2, 2, 1.0, 0, 400),
        (3, 3, 1.0, 0, 1),
    ]
    assert rows_read.value == len(texts)


def test_window_size_is_close_to_item_length():
    assert all(
        0.8 * size <= get_window_size(size) <= size for size in range(1, MAX_WINDOW)
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(block_fingerprints=100, filter_bytes=1)]
)
def test_benchmark_matches_equal_brute_force_results(spark, matching):
    texts = [
        *EDGE_CASE_TEXTS,
        *BENCHMARK_ITEMS.values(),
        *(make_prose(n, 300) for n in range(20)),
    ]
    texts += [
        f"{make_prose(n, 7 * n)} {item} {make_prose(n, 40)}"
        for n, item in BENCHMARK_ITEMS.items()
    ]
    texts += [f"{make_prose(1, 16_370)} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[1]}"]
    texts += [
        "“"
        + BENCHMARK_ITEMS[2].replace("ka", "KA").replace("é", "É").replace(" ", ",\n")
        + "”"
    ]
    texts += [
        f"{make_prose(2, 30)} {apply_random_edits(BENCHMARK_ITEMS[5], 1, edits)} {make_prose(3, 9)}"
        for edits in (4, 60)
    ]
    texts += [
        apply_random_edits(BENCHMARK_ITEMS[4], 2, 1),
        " ".join(reversed(words(503, 59))),
        make_prose(504, 115),
    ]
    texts += [make_prose(502, 16), " ".join(words(502, 31)[16:])]
    expected = {
        (doc_id, item_id): pytest.approx(similarity)
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS.items()
        if (similarity := plain.best_similarity(text, item)) >= 0.8
    }
    items = make_benchmark(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (3, BENCHMARK_ITEMS[3]),
            (8, None),
            (9, ""),
            (10, "?!"),
        ],
    )
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    matches = find_benchmark_matches(docs, items, matching).collect()
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == expected
    assert len(matches) == len(expected) == 20
    assert (16_370, 59) in [(row.first_word, row.n_words) for row in matches]


def recall(spark, items: dict, quotations: list[tuple[int, str]]) -> float:
    """Compute recall over (item, text) pairs, using brute-force search as ground truth."""
    expected = {
        (doc_id, item_id)
        for doc_id, (item_id, text) in enumerate(quotations)
        if plain.best_similarity(text, items[item_id]) >= 0.8
    }
    docs = make_documents(spark, enumerate(text for _, text in quotations))
    matches = {
        row[:2]
        for row in find_benchmark_matches(
            docs, make_benchmark(spark, items.items())
        ).collect()
    }
    assert matches <= expected and len(expected) > 100
    return len(matches) / len(expected)


def test_finds_all_truncated_quotations_meeting_threshold(spark):
    items = {size: make_prose(size, size) for size in range(6, 70)}
    quotations = [
        (size, " ".join(tokens))
        for size in items
        for num_removed in {size // 12, size // 7, (size - 4) // 5, size // 4}
        for tokens in (
            words(1, 9) + words(size, size - num_removed),
            words(size, size)[num_removed:] + words(2, 9),
            words(1, 20) + words(size, size)[num_removed:] + words(2, 9),
        )
    ]
    assert recall(spark, items, quotations) == 1


def test_finds_edited_quotations_with_high_recall(spark):
    items = {size: make_prose(size, size) for size in range(50, 110)}
    quotations = [
        (
            size,
            f"{make_prose(1, 9)} {apply_random_edits(item, seed + size, size // 50)} {make_prose(2, 9)}",
        )
        for size, item in items.items()
        for seed in (0, 1000, 2000)
    ]
    assert recall(spark, items, quotations) >= 0.99


def test_flag_and_drop_handle_nulls_and_duplicate_rows(spark):
    leaked_text = f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (2, None),
        (2, None),
        (3, BENCHMARK_ITEMS[3]),
        (None, leaked_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    items = make_benchmark(
        spark,
        [(2, BENCHMARK_ITEMS[2]), (1, BENCHMARK_ITEMS[1]), (None, BENCHMARK_ITEMS[3])],
    )
    assert [
        tuple(row) for row in flag_contaminated(docs, items).orderBy("doc_id").collect()
    ] == [
        *[(1, True, 2, 1, 1.0)] * 2,
        *[(2, False, 0, None, None)] * 2,
        (3, True, 1, None, 1.0),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and [
        row.doc_id for row in clean_docs.collect()
    ] == [2, 2]
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 5
