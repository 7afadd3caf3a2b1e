"""Tests for URL parsing, rule precedence and held-out accuracy. All sites are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.llm import url_filter
from tallydesk.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    TrainingConfig,
    UrlModel,
    fit,
    classify_urls,
)
from tests.llm.corpora import table, with_conflicting_columns, words
from tests.llm.plans import assert_no_python_udfs, assert_no_shuffle

RULES = [
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(BLOCK, "tie.org"),
    Rule(ALLOW, "tie.org"),
]
BLOCK_ALL_MODEL = UrlModel((3.0, 0.0))
LONG_PATH = "/" + "é" * 200_000

CASES = {
    "http://Example.COM/en/1?x=/fr/#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?to=http://b.com/": ("example.com", "", None, BLOCK),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, BLOCK),
    "x://É\nA.com/a\nb#c": ("É\na.com", "/a\nb", "com/", ALLOW),
    "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
    f"http://a.com{LONG_PATH}": ("a.com", LONG_PATH, "com/", ALLOW),
    "example.com/en/": ("", "", None, BLOCK),
    "": ("", "", None, BLOCK),
    None: ("", "", None, BLOCK),
}


def make_labelled_urls(spark, seeds):
    def make_example(seed: int) -> tuple[str, bool]:
        rng, parts = random.Random(seed), words(seed, 4)
        if blocked := rng.random() < 0.4:
            parts[rng.randrange(4)] = rng.choice(["casino", "pills", "xxx-cams"])
        return "https://{}-{}.example.org/{}/{}".format(*parts), blocked

    return table(spark, map(make_example, seeds), "url string, blocked boolean")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages = table(spark, [(url, "old") for url in CASES] * 2, "url string, host string")
    classified_df = classify_urls(
        with_conflicting_columns(pages), BLOCK_ALL_MODEL, RULES
    )
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert len(rows) == 2 * len(CASES) and rows[0].chance == "mine"
    assert_no_python_udfs(classified_df)
    assert_no_shuffle(classified_df)


def test_classifies_held_out_urls_by_host_and_path(spark):
    invalid_df = table(
        spark, [(None, True), ("http://a.org/", None)], "url string, blocked boolean"
    )
    model = fit(
        with_conflicting_columns(
            make_labelled_urls(spark, range(500)).union(invalid_df)
        ),
        TrainingConfig(max_rows=400),
    )
    rows = classify_urls(make_labelled_urls(spark, range(1000, 1300)), model).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 0.97 * len(
        rows
    )


def test_probabilities_match_reference_logistic_regression(spark):
    config = TrainingConfig(buckets=256, tolerance=1e-9)
    classified_df = classify_urls(
        make_labelled_urls(spark, range(80)),
        fit(make_labelled_urls(spark, range(80)), config),
    )
    hashes = url_filter.ngram_hashes(F.col("host"), F.col("path"))
    rows = classified_df.withColumn(
        "hashes", F.transform(hashes, lambda gram: F.hash(gram))
    ).collect()
    inputs = np.zeros((len(rows) + 2, config.buckets + 1))
    for features, row in zip(inputs, rows):
        buckets = np.unique(np.array(row.hashes) % config.buckets)
        features[buckets] = len(buckets) ** -0.5
    inputs[:, -1], labels = 1, [*(row.blocked for row in rows), 0, 1]
    ridge = np.diag([config.ridge * len(inputs)] * config.buckets + [0])
    weights = np.zeros(len(ridge))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + ridge @ weights
        )
    assert [row.block_chance for row in rows] == pytest.approx(
        probabilities[:-2], abs=1e-3
    )


def test_model_trained_on_empty_input_allows_urls(spark):
    (row,) = classify_urls(
        make_labelled_urls(spark, [1]), fit(make_labelled_urls(spark, []))
    ).collect()
    assert (row.block_chance, row.verdict) == (0.5, ALLOW)


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "com")
