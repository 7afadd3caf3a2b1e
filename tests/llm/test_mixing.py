"""Tests for token budgets and epoch sampling against hand-computed and pure-Python results."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallydesk.llm.mixing import MixtureConfig, mix_sources, compute_token_budgets
from tests.llm.corpora import prose, table, with_conflicting_columns
from tests.llm.plans import assert_no_python_udfs, assert_no_shuffle

SCHEMA = "doc_id long, text string, lang string, source string"
MIXTURE = MixtureConfig(
    domains={"blogs": "web", "forums": "web", "novels": "books"},
    weights={"web": 3, "books": 1, "other": 0, "*/en": 9, "web/en": 2},
    max_epochs=1,
)
LEAVES = [
    ("en", "blogs"),
    ("en", "forums"),
    ("de", "blogs"),
    ("en", "novels"),
    ("en", "spam"),
]


@pytest.mark.parametrize(
    ("available", "total", "expected"),
    [
        pytest.param(
            [900, 900, 900, 900, 900], 401, [101, 100, 100, 100, 0], id="plenty"
        ),
        pytest.param(
            [30, 900, 900, 900, 900], 400, [30, 170, 100, 100, 0], id="sibling helps"
        ),
        pytest.param(
            [30, 50, 900, 900, 900], 400, [30, 50, 220, 100, 0], id="language helps"
        ),
        pytest.param(
            [30, 50, 20, 900, 900], 400, [30, 50, 20, 300, 0], id="domain helps"
        ),
        pytest.param([30, 50, 0, 60, 900], 400, [30, 50, 0, 60, 0], id="all exhausted"),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, available, total, expected
):
    docs = table(
        spark,
        [(n, "", *leaf) for n, leaf in zip(available, LEAVES, strict=True)],
        SCHEMA,
    )
    budgets_df = compute_token_budgets(
        docs, replace(MIXTURE, total_tokens=total), tokens=F.col("doc_id")
    )
    actual = {(row.lang, row.source): row.budget for row in budgets_df.collect()}
    assert [actual[leaf] for leaf in LEAVES] == expected


def reference_budgets(
    path: tuple, node_budget: float, available: dict, weights: dict
) -> dict:
    """Split the budget among children by weight, redistributing any excess over their capacity."""
    if path in available:
        return {path: node_budget}
    capacity, shares = Counter(), {}
    for leaf, tokens in available.items():
        if leaf[: len(path)] == path:
            capacity[leaf[: len(path) + 1]] += tokens
    while pending := capacity.keys() - shares.keys():
        unit_share = (node_budget - sum(shares.values())) / sum(
            weights[child] for child in pending
        )
        saturated = [
            child for child in pending if unit_share * weights[child] >= capacity[child]
        ]
        shares |= {
            child: min(capacity[child], unit_share * weights[child])
            for child in saturated or pending
        }
    subtree_budgets = (
        reference_budgets(child, share, available, weights)
        for child, share in shares.items()
    )
    return {
        leaf: budget for budgets in subtree_budgets for leaf, budget in budgets.items()
    }


@pytest.mark.parametrize("share", [0.3, 0.9])
def test_budgets_match_reference_on_random_tree(spark, share):
    rng = random.Random(share)
    domains = {f"source{n}": f"domain{rng.randrange(5)}" for n in range(25)}
    leaves = [
        (domains[source], lang, source)
        for source in domains
        for lang in ("en", "de", "fr")
    ]
    available = {leaf: int(10 ** rng.uniform(1, 5)) for leaf in rng.sample(leaves, 50)}
    weights = {
        leaf[:depth]: rng.randint(1, 9) for leaf in leaves for depth in (1, 2, 3)
    }
    total = int(share * sum(available.values()))
    weights_by_path = {"/".join(path): weight for path, weight in weights.items()}
    docs = table(
        spark, [(tokens, "", *leaf[1:]) for leaf, tokens in available.items()], SCHEMA
    )
    config = MixtureConfig(domains, weights_by_path, total_tokens=total, max_epochs=1)
    actual = {
        row[:3]: row.budget
        for row in compute_token_budgets(docs, config, F.col("doc_id")).collect()
    }
    assert actual == pytest.approx(
        reference_budgets((), total, available, weights), abs=3
    )
    assert sum(actual.values()) == total


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    rows = [(n, prose(n, 1 + n % 9), "en", "hot") for n in range(3000)]
    rows += [(3000 + n, prose(n, 20), "en", None) for n in range(40)]
    rows += [(4000 + n, prose(n, 10), None, "tiny") for n in range(3)]
    rows += [(5000, prose(1, 50_000), "de", "long")]
    rows += [(5001, None, "en", "hot"), (5002, "", "fr", "blank")]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs, MixtureConfig(total_tokens=8090, max_epochs=3, seed=7))
    budgets = {
        ("en", "hot"): 2000,
        ("en", None): 2000,
        (None, "tiny"): 90,
        ("de", "long"): 4000,
    }

    epochs_df = docs.filter("text != ''").withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]))
    )
    epochs_df = epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(7), F.col("epoch").cast("long"), "doc_id")
    )
    expected = []
    remaining = defaultdict(int, budgets)
    for row in epochs_df.select("doc_id", "epoch", "text", "lang", "source").collect():
        if tokens_used := min(len(row.text.split()), remaining[row.lang, row.source]):
            expected.append((row.doc_id, row.epoch, tokens_used))
            remaining[row.lang, row.source] -= tokens_used
    assert not any(remaining.values())
    assert sorted(
        mixed_df.select("doc_id", "epoch", "tokens_used").collect()
    ) == sorted(expected)
    assert mixed_df.columns[: len(docs.columns)] == docs.columns
    assert_no_python_udfs(mixed_df)
    assert_no_shuffle(mixed_df)


def test_rows_with_duplicate_ids_split_remaining_budget(spark):
    docs = table(spark, [(None, prose(1, 10), "en", "web")] * 2, SCHEMA)
    rows = mix_sources(docs, MixtureConfig(total_tokens=26)).collect()
    assert Counter((row.epoch, row.tokens_used) for row in rows) == {
        (0, 10): 2,
        (1, 3): 2,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(weights={"web": -1})
