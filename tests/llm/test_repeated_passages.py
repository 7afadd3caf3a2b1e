"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tallydesk.llm.repeated_passages import AnchorConfig, remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


def assert_matches_reference(spark, texts: dict, config: AnchorConfig) -> None:
    docs = with_conflicting_columns(make_documents(spark, texts.items()))
    rows = remove_repeated_passages(docs, config).collect()
    expected = plain.deduplicate_words(texts, config.window_words)
    assert {row.doc_id: plain.split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words - sum(end - start for start, end in row.removed) == len(
            expected[row.doc_id]
        )


def test_detects_window_length_passage_at_every_offset_pair(spark):
    texts = {}
    for pair in range(31 * 31):
        for side, offset in enumerate(divmod(pair, 31)):
            texts[2 * pair + side] = f"lead{side} " * offset + prose(pair, 50)
    assert_matches_reference(spark, texts, AnchorConfig())


def test_matches_reference_on_edge_cases_long_texts_and_frequent_passages(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 49),
        prose(1, 49),
        prose(2, 80_000),
        prose(2, 70_000),
    ]
    texts += [
        f"{prose(n, n % 40)}\n{prose(3, 55)}\t{prose(n + 999, n % 7)}"
        for n in range(300)
    ]
    texts += [f"{prose(4, 60)} {prose(4, 60)}", "a " * 60 + "b"]
    assert_matches_reference(
        spark, dict(enumerate(texts[::-1], start=-9)), AnchorConfig()
    )


def test_matches_reference_on_small_vocabulary_with_custom_difference_cover(spark):
    rng = random.Random(1)
    texts = {n: " ".join(rng.choices("abc", k=rng.randrange(80))) for n in range(150)}
    assert_matches_reference(spark, texts, AnchorConfig(9, period=7, cover=(0, 1, 3)))


def test_preserves_whitespace_and_does_not_treat_duplicate_rows_as_repeats(spark):
    passage = prose(1, 50)
    text_with_repeat = f" Before:\n{passage}\n\nafter  it\n"
    docs = make_documents(
        spark,
        [
            (1, passage),
            (1, passage),
            (2, text_with_repeat),
            (2, text_with_repeat),
            (None, passage),
        ],
    )
    rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(row.text, [tuple(span) for span in row.removed]) for row in rows] == [
        *[(passage, [])] * 2,
        *[(" Before:\nafter  it\n", [(1, 51)])] * 2,
    ]


def test_removes_only_in_bounds_spans_from_rows_with_duplicate_ids(spark):
    docs = make_documents(
        spark, [(1, prose(1, 60)), (2, f"x {prose(1, 60)}"), (2, "short")]
    )
    assert {row.text for row in remove_repeated_passages(docs).collect()} == {
        prose(1, 60),
        "x ",
        "short",
    }


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        AnchorConfig(cover=(0, 1, 2))
