"""Tests comparing PageRank and case-mix adjustment with row-by-row Python implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean

from tallydesk.operators import resolution
from tallydesk.operators.graphs import page_rank
from tallydesk.plans.assignees import case_mix_adjusted_ttr
from tallydesk.plans.history import handoff_rank
from tests.compare import assert_same_rows, sql_rows
from tests.rows import make_dataframe


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        incoming = {node: dangling_mass / len(nodes) for node in nodes}
        for src, dst in edges:
            incoming[dst] += scores[src] / out_degree[src]
        scores = {node: 0.15 / len(nodes) + 0.85 * incoming[node] for node in nodes}
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]


def group_means(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def reference_case_mix(data_dir):
    tickets = sql_rows(data_dir, "case_mix_observations")
    assignee_effects = defaultdict(float)
    for _ in range(10):
        category_effects = group_means(
            (category, y - assignee_effects[name]) for name, category, y in tickets
        )
        assignee_effects = group_means(
            (name, y - category_effects[category]) for name, category, y in tickets
        )
    global_mean = fmean([y for _, _, y in tickets] or [0])
    raw_effects = group_means((name, y - global_mean) for name, _, y in tickets)
    counts = Counter(name for name, _, _ in tickets)
    return [
        (name, n, math.exp(raw_effects[name]), math.exp(assignee_effects[name]))
        for name, n in counts.items()
    ]


def test_page_rank_with_dangling_and_source_nodes(spark):
    handoffs = [
        ("start", "a"),
        ("a", "b"),
        ("a", "b"),
        ("a", "end"),
        ("b", "a"),
        ("b", ""),
    ]
    edges = [(*edge, weight) for edge, weight in Counter(handoffs).items()]
    ranks_df = page_rank(
        make_dataframe(spark, "source string, target string, weight bigint", edges),
        3,
        0.85,
    )
    assert_same_rows(ranks_df, reference_page_rank(handoffs, 3))


def test_handoff_rank(spark, any_dir):
    handoffs = sql_rows(any_dir, "handoffs")
    assert_same_rows(handoff_rank(spark, any_dir), reference_page_rank(handoffs, 20))


def test_case_mix(spark, any_dir):
    assert_same_rows(case_mix_adjusted_ttr(spark, any_dir), reference_case_mix(any_dir))


def test_case_mix_with_too_many_categories_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(resolution, "MAX_BROADCAST_KINDS", 1)
    assert_same_rows(
        case_mix_adjusted_ttr(spark, awkward_dir), reference_case_mix(awkward_dir)
    )
