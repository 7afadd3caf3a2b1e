"""Tests for text counts, quantile sketches and adaptive thresholds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.llm import quantiles
from tallydesk.llm.quality_rules import (
    compute_adaptive_limits,
    drop_low_quality,
    evaluate_document_quality,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.llm.plans import assert_no_shuffle, get_physical_plan

SCHEMA = "doc_id long, text string, lang string, source string"


def make_markup_text(seed: int) -> str:
    return " ".join(
        f"<{word}>" if i % 3 else word for i, word in enumerate(words(seed, 90))
    )


def test_text_counts_match_reference_and_base_rules_apply(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "#", "<|", " ", " ", "\n", "\n", "\r\n", "\u00a0"]
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        half_repeated.replace(prose(2, 50), prose(2, 49)),
    ]
    texts += [*EDGE_CASE_TEXTS, prose(4, 100_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    docs = table(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)], SCHEMA
    )
    rows = evaluate_document_quality(docs).orderBy("doc_id").collect()
    assert [tuple(row[1:6]) for row in rows] == [
        plain.text_counts(text) for text in texts
    ]
    assert [row.base_failed for row in rows[:5]] == [True, False, False, True, True]
    assert not any(row.kept for row in rows if row.base_failed)


def test_thresholds_apply_per_language_and_source(spark):
    rows = [(n, prose(n, 90), "en", "novels") for n in range(-1200, 600)]
    rows += [(600 + n, make_markup_text(n), "en", "markup") for n in range(110)]
    rows += [(800 + n, make_markup_text(n), None, None) for n in range(110)]
    group_keys = [
        ("en", "novels"),
        ("en", "markup"),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    rows += [
        (1000 + n, make_markup_text(999), *key) for n, key in enumerate(group_keys)
    ]
    results = (
        evaluate_document_quality(table(spark, rows, SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept for row in results[:-5])
    assert [row.kept for row in results[-5:]] == [False, True, False, True, False]
    assert results[-1].outliers == "symbols"


def make_symbol_text(seed: int, symbol_count: int) -> str:
    return " ".join(
        f"{seed:04}{i:02}{'#' if i < symbol_count else 'x'}" for i in range(100)
    )


def symbol_limits(spark, rows) -> dict:
    limits_df = compute_adaptive_limits(table(spark, rows, SCHEMA)).filter(
        "ratio = 'symbols'"
    )
    return {(row.lang, row.source): row.high for row in limits_df.collect()}


def test_limits_track_upper_tail_and_grow_smoothly_with_group_size(spark):
    rows = [(n, make_symbol_text(n, 0), "en", "flat") for n in range(3000)]
    rows += [
        (n, make_symbol_text(n, 20 * (n % 5 == 0)), "en", "tailed") for n in range(1000)
    ]
    for size in (10, 99, 101):
        rows += [
            (n, make_symbol_text(n, 30 * n // size), "en", str(size))
            for n in range(size)
        ]
    limits = {
        source: limit for (_, source), limit in symbol_limits(spark, rows).items()
    }
    assert limits["flat"] < 0.05 and limits["tailed"] > 0.2
    assert (
        limits["flat"]
        < limits["10"]
        < limits["99"]
        == pytest.approx(limits["101"], rel=0.05)
    )


def test_filter_decisions_match_exact_quantile_reference(spark):
    rng = np.random.default_rng(1)
    langs = rng.choice(2, 1500, p=[0.9, 0.1])
    sources = rng.choice(3, 1500, p=[0.7, 0.28, 0.02])
    symbol_counts = np.minimum(
        rng.pareto(1.2, 1500) * (1 + sources + langs) / 3, 100
    ).astype(int)
    rows = [
        (n, make_symbol_text(n, symbol_counts[n]), str(langs[n]), str(sources[n]))
        for n in range(1500)
    ]
    results = (
        evaluate_document_quality(table(spark, rows, SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    keep_mask = np.array([row.kept for row in results])
    for lang, source in set(zip(langs, sources, strict=True)):
        group_mask = (langs == lang) & (sources == source)
        lang_weights = (langs == lang) + 100 / len(rows)
        weights = group_mask + 100 * lang_weights / lang_weights.sum()
        levels = [0.5, 0.85, 0.9, 0.95, 0.99]
        median, *tail_quantiles = np.quantile(
            symbol_counts + 1, levels, weights=weights, method="inverted_cdf"
        )
        tail_harmonic_mean = len(tail_quantiles) / sum(1 / q for q in tail_quantiles)
        limit = tail_harmonic_mean + 3 * (tail_harmonic_mean - median)
        assert keep_mask[group_mask & (symbol_counts < 0.95 * limit)].all()
        assert not keep_mask[group_mask & (symbol_counts > 1.05 * limit)].any()
    assert 10 < (~keep_mask).sum() < 100


def test_filter_preserves_valid_rows_and_columns(spark):
    valid_rows = [(n, prose(n, 80), "en", None) for n in range(9)]
    valid_rows += [valid_rows[0], (None, prose(9, 80), None, None)]
    low_quality_rows = [
        (20, None, "en", None),
        (21, "buy " * 99, "en", None),
        (0, make_markup_text(1), "en", None),
    ]
    docs = with_conflicting_columns(table(spark, valid_rows + low_quality_rows, SCHEMA))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(repr(row[:4]) for row in filtered_df.collect()) == sorted(
        map(repr, valid_rows)
    )
    assert_no_shuffle(filtered_df)
    assert get_physical_plan(filtered_df.select("*")).count("ArrowEvalPython") == 1


def test_merged_sketches_stay_within_relative_error_bound(spark):
    values = [0.0] * 100 + [math.exp(random.Random(n).gauss(0, 3)) for n in range(900)]
    df = table(
        spark, [(n % 7, x) for n, x in enumerate([*values, None])], "part int, x double"
    )
    sketches_df = quantiles.build_sketches(
        df.withColumn("all", F.lit(1)), ["all", "part"], "x"
    )
    merged = quantiles.estimate_quantiles(
        sketches_df, ["all"], zero=0.1, median=0.5, tail=0.99
    ).first()
    assert (merged["count"], merged.zero) == (1000, 0.0)
    assert merged.median == pytest.approx(
        sorted(values)[499], rel=quantiles.RELATIVE_ERROR
    )
    assert merged.tail == pytest.approx(
        sorted(values)[989], rel=quantiles.RELATIVE_ERROR
    )
