"""Tests that array-based text views match a regex reference regardless of column slicing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.arrays import merge_spans
from tallydesk.llm.repeats import mark_local_repeats
from tallydesk.llm.texts import Texts, chunk_slices
from tests.llm import plain

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x0b\x00é\u00a0😀", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    assert words.counts.tolist() == [len(plain.split_words(text)) for text in texts]
    expected = [
        window
        for text in texts
        for window in plain.windows(plain.split_words(text), width)
    ]
    hashes = words.windows(width)[2].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_every_row_exactly_once(texts, chunk_size):
    slices = chunk_slices(pa.array(texts, pa.string()), chunk_size)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_hot_key_emits_two_unresolved_rows_per_task():
    columns = {"key": np.array([7] * 1000 + [8]), "doc_id": np.arange(1001)[::-1]}
    (batch,) = mark_local_repeats([columns], "key")
    assert [row["doc_id"] for row in batch.to_pylist() if not row["settled"]] == [
        1000,
        1,
        0,
    ]
