"""Tests for the compression classifier on held-out texts."""

import math

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tallydesk.llm.compression_classifier import TrainingConfig, _fit_platt_scaling, fit
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.llm.plans import assert_no_shuffle


def spam(seed: int, count: int) -> str:
    # Synthetic low-quality text.
    return " ".join(f"{word.upper()}$$$" for word in words(seed, count))


def make_text(doc_id: int) -> str:
    return (prose if doc_id % 4 else spam)(doc_id, 40 + doc_id % 200)


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def scores(spark, model, texts) -> list:
    return (
        model.score(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, make_text(n)) for n in range(400)] + [
        (400, None),
        (None, "x"),
        (1, make_text(1)),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(401)] + [
        (None, 1),
        (2, None),
        (3, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    return fit(
        docs, make_labels(spark, labels), TrainingConfig(max_rows=300, max_pieces=500)
    )


def test_classifies_held_out_texts_correctly_with_high_confidence(spark, model):
    rows = scores(spark, model, [make_text(n) for n in range(1000, 1200)])
    assert [row.predicted for row in rows] == [int(n % 4 > 0) for n in range(200)]
    assert sum((row.score - row.predicted) ** 2 for row in rows) / len(rows) < 0.01


def test_scores_match_reference_compression_with_both_dictionaries(spark, model):
    def compressed_size(data: bytes, dictionary: bytes) -> int:
        options = {"write_dict_id": False, "write_content_size": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        chunk_size = math.ceil(len(data) / math.ceil(len(data) / 1024))
        return sum(
            len(compressor.compress(data[i : i + chunk_size]))
            for i in range(0, len(data), chunk_size)
        )

    texts = [
        *EDGE_CASE_TEXTS[2:],
        *(f"{prose(n, 30 * n)} {spam(n, 200)}" for n in range(20)),
    ]
    for text, row in zip(texts, scores(spark, model, texts), strict=True):
        data, dicts = text.encode(), model.dictionaries
        margin = (
            compressed_size(data, dicts.bad) - compressed_size(data, dicts.good)
        ) / len(data)
        assert row.margin == margin
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.slope * margin - model.intercept))
        )


def test_platt_scaling_loss_is_no_worse_than_grid_search():
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 1], [30, 70])
    margins = rng.normal(labels / 10, 0.08)
    targets = np.where(labels, 71 / 72, 1 / 32)

    def log_loss(slope: float, intercept: float) -> float:
        probabilities = 1 / (1 + np.exp(-slope * margins - intercept))
        return -(
            targets * np.log(probabilities) + (1 - targets) * np.log(1 - probabilities)
        ).sum()

    losses = [
        log_loss(slope, intercept / 10)
        for slope in range(40)
        for intercept in range(-20, 20)
    ]
    assert log_loss(*_fit_platt_scaling(margins, labels)) <= min(losses)


def test_prediction_uses_full_text(spark, model):
    texts = [f"{prose(1, 500)} {spam(1, 50_000)}", f"{spam(1, 500)} {prose(1, 50_000)}"]
    assert [row.predicted for row in scores(spark, model, texts)] == [0, 1]


def test_scores_edge_case_texts(spark, model):
    rows = scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].margin == rows[1].margin == 0


def test_scoring_preserves_other_columns_without_shuffle(spark, model):
    conflicting_docs = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (1, "a")])
    )
    docs = conflicting_docs.drop("score").withColumn("Score", F.lit("old"))
    scored = model.score(docs)
    assert scored.columns == [*docs.columns[:-1], "score", "predicted"]
    assert [row["odd.name"] for row in scored.collect()] == ["mine", "mine"]
    assert_no_shuffle(scored)


def test_falls_back_to_class_prior_with_too_few_labels(spark):
    docs = make_documents(spark, [(1, "tiny")])
    (unlabelled,) = fit(docs, make_labels(spark, [])).score(docs).collect()
    assert (unlabelled.score, unlabelled.predicted) == (0.5, 1)
    (one_class,) = scores(spark, fit(docs, make_labels(spark, [(1, 0)])), [""])
    assert one_class.score == pytest.approx(1 / 3)
