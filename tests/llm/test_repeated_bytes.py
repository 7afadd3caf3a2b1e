"""Tests for induced suffix sorting, and for byte-level deduplication against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tallydesk.llm.induced_sort import POSITION, SHARED, iter_sorted_suffixes
from tallydesk.llm.rank_queue import RankQueue, SpillConfig, create_shared_spill
from tallydesk.llm.repeated_bytes import (
    ShardingConfig,
    _extract_segments,
    remove_repeated_bytes,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def assert_matches_reference(spark, texts: dict, config: ShardingConfig) -> None:
    rows = remove_repeated_bytes(
        with_conflicting_columns(make_documents(spark, texts.items())), config
    ).collect()
    actual = {
        row.doc_id: (bytes(row.kept), [tuple(span) for span in row.removed])
        for row in rows
    }
    assert actual == plain.deduplicate_bytes(texts, config.match_bytes)
    assert all(row.n_bytes == len((texts[row.doc_id] or "").encode()) for row in rows)


@pytest.mark.parametrize("capacity", [16, 1000])
@pytest.mark.parametrize("seed", range(20))
def test_suffix_order_and_lcp_lengths_match_brute_force(tmp_path, seed, capacity):
    rng = random.Random(seed)
    patterns = [
        rng.choices(range(1, 2 + seed % 4), k=rng.randint(1, 12)) for _ in range(3)
    ]
    text = [
        symbol
        for pattern in rng.choices(patterns, k=1 + 3 * seed)
        for symbol in pattern
    ] + [0]
    max_lcp = rng.choice([1, 7, 200])
    blocks = iter_sorted_suffixes(
        np.array(text, np.uint16), max_lcp, SpillConfig(str(tmp_path), capacity)
    )
    records = np.concatenate(list(blocks))
    suffixes = sorted((text[pos:] for pos in range(len(text))), reverse=True)
    assert [text[pos:] for pos in records[:, POSITION]] == suffixes
    lcp_lengths = [
        len(os.path.commonprefix(suffixes[i : i + 2])) for i in range(len(text) - 1)
    ]
    assert records[:, SHARED].tolist() == [0] + [
        min(length, max_lcp) for length in lcp_lengths
    ]
    assert not list(tmp_path.iterdir())


def test_queue_spills_to_disk_when_over_capacity(tmp_path):
    queue = RankQueue(10_000, SpillConfig(str(tmp_path), capacity=500))
    for ranks in np.split(np.random.default_rng(1).permutation(10_000), 50):
        queue.push(np.column_stack([ranks, -ranks, ranks, ranks]))
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) >= 16 * (
        10_000 - 2 * 500
    )
    assert np.concatenate(list(queue.drain()))[:, 1].tolist() == [
        -rank for rank in range(10_000)
    ]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(shard_bytes=20_000, queue_tuples=4000),
        ShardingConfig(probe_share=1.0, crowded_pieces=20),
    ],
    ids=["default", "spilling", "crowded"],
)
def test_result_is_independent_of_sharding(spark, sharding):
    shared_line = prose(1, 30)[:45]
    min_match = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(2, 50_000),
        apply_random_edits(prose(2, 50_000), 1, 20),
    ]
    texts += [
        min_match[1:],
        min_match[1:],
        min_match,
        f"é{min_match}é",
        f"{prose(3, 40)} {prose(3, 40)}",
    ]
    texts += [
        f"{prose(n % 50, 20)} {shared_line} {prose(n % 70 + 99, 20)}"
        for n in range(200)
    ]
    assert_matches_reference(spark, dict(enumerate(texts[::-1], start=-9)), sharding)


def test_matches_reference_on_small_alphabet(spark):
    rng = random.Random(1)
    texts = {n: "".join(rng.choices("aaab", k=rng.randrange(200))) for n in range(100)}
    assert_matches_reference(
        spark, texts, ShardingConfig(match_bytes=20, minimizer_bytes=9)
    )


@pytest.mark.parametrize("period", ["=", "ab", f"{'=' * 120} {prose(1, 9)}"])
def test_periodic_text_produces_few_segments(period):
    text = (period * 1_000_000)[:1_000_000].encode()
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    segments = pa.Table.from_batches(_extract_segments(ShardingConfig(), [batch]))
    assert (
        len(segments) < 1000 and sum(segments["strings"].to_pylist()) == len(text) - 99
    )


def test_long_periodic_runs_keep_only_first_period(spark):
    texts = {1: "=" * 12_000_000, 2: "ab" * 6_000_000, 3: f"<{'=' * 100}>"}
    rows = remove_repeated_bytes(make_documents(spark, texts.items())).collect()
    assert {row.doc_id: bytes(row.kept) for row in rows} == {
        1: b"=",
        2: b"ab",
        3: b"<>",
    }


def test_spill_path_includes_filesystem_scheme(spark):
    assert create_shared_spill(spark, 10).folder.startswith("file:/")


def test_rows_with_duplicate_ids_are_treated_as_one_document(spark):
    text = prose(1, 40)
    rows = [
        (1, text),
        (1, text),
        (2, f"<{text}>"),
        (2, f"<{text}>"),
        (2, "short"),
        (None, text),
    ]
    results = (
        remove_repeated_bytes(make_documents(spark, rows))
        .orderBy("doc_id", "kept")
        .collect()
    )
    assert [bytes(row.kept).decode() for row in results] == [
        text,
        text,
        "<>",
        "<>",
        "short",
    ]
