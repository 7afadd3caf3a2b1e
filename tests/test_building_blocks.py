"""Tests comparing the skew-safe operators with single-machine reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallydesk.operators import ordered
from tallydesk.operators.graphs import connected_components, find_roots
from tallydesk.operators.ordered import (
    Ordering,
    apply_in_slices,
    running_sums,
    apply_with_skew_handling,
)
from tallydesk.operators.percentiles import exact_percentiles
from tests.compare import assert_same_rows
from tests.rows import make_dataframe

SCHEMA = "key string, position int, value bigint"
ORDERING = Ordering(["key"], ["position"])


@pytest.fixture(scope="module")
def rows():
    """Generate rows with null keys, null values and a hot key covering about half the data."""
    rng = random.Random(7)
    keys = ["hot"] * 4 + [None, "", "a", "b"]
    positions = sorted(rng.sample(range(-200, 600), 300))
    return [
        (rng.choice(keys), pos, rng.choice([None, *range(-9, 30)])) for pos in positions
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups.values()


def reference_lag_lead(rows):
    for group in group_by_key(rows):
        values = [None, *(value for _, _, value in group), None]
        yield from (
            (*row, lag, lead) for row, lag, lead in zip(group, values, values[2:])
        )


def add_neighbours(data, ordering):
    return ordering.neighbours(
        data, before={"before": "value"}, after={"after": "value"}
    )


@pytest.mark.parametrize("count", [14, 300])
def test_lag_and_lead_cross_slice_boundaries(uncoalesced, rows, count):
    result_df = apply_in_slices(
        make_dataframe(uncoalesced, SCHEMA, rows[:count]), ORDERING, add_neighbours
    )
    assert_same_rows(result_df, reference_lag_lead(rows[:count]))


def test_hot_key_is_split_into_balanced_slices(uncoalesced, rows):
    def count_rows_per_slice(sliced_df, _):
        return sliced_df.groupBy("key", "_slice").count()

    sizes_df = apply_in_slices(
        make_dataframe(uncoalesced, SCHEMA, rows), ORDERING, count_rows_per_slice
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= len(rows) / 6


@pytest.mark.parametrize("aggregate, fold", [(F.sum, sum), (F.min, min), (F.max, max)])
def test_running_aggregates_cross_slice_boundaries(uncoalesced, rows, aggregate, fold):
    expected = []
    for group in group_by_key(rows):
        for count, row in enumerate(group, start=1):
            window_values = [
                value for _, _, value in group[:count] if value is not None
            ]
            expected.append((*row, fold(window_values) if window_values else None))
    result_df = apply_in_slices(
        make_dataframe(uncoalesced, SCHEMA, rows),
        ORDERING,
        lambda sliced_df, ordering: ordering.running(
            sliced_df, aggregate, so_far=F.col("value")
        ),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "crowded_rows, max_listed, treatment",
    [
        (1_000, 9, {"whole": 5}),
        (100, 9, {"whole": 4, "sliced": 1}),
        (1, 2, {"sliced": 5}),
    ],
)
def test_only_skewed_groups_are_sliced(
    spark, rows, monkeypatch, crowded_rows, max_listed, treatment
):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", crowded_rows)
    monkeypatch.setattr(ordered, "MAX_LISTED_GROUPS", max_listed)
    group_counts = {}

    def transform(data, ordering):
        strategy = "whole" if ordering is ORDERING else "sliced"
        group_counts[strategy] = data.select("key").distinct().count()
        return add_neighbours(data, ordering)

    result_df = apply_with_skew_handling(
        make_dataframe(spark, SCHEMA, rows + rows[:40]), ORDERING, transform
    )
    assert_same_rows(result_df, reference_lag_lead(rows))
    assert group_counts == treatment


def test_rows_are_numbered_across_range_partitions(uncoalesced, rows):
    descending = Ordering(["key"], [F.desc("position")])
    numbered_df = running_sums(
        make_dataframe(uncoalesced, SCHEMA, rows), descending, row_no=F.lit(1)
    )
    expected = [
        (*row, n)
        for group in group_by_key(rows)
        for n, row in enumerate(group[::-1], start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_global_running_sum_spans_range_partitions(uncoalesced, rows):
    global_ordering = Ordering([], ["position"])
    result_df = running_sums(
        make_dataframe(uncoalesced, SCHEMA, rows),
        global_ordering,
        total=F.col("position"),
    )
    totals = accumulate(position for _, position, _ in rows)
    assert len(result_df.inputFiles()) > 1
    assert_same_rows(result_df, [(*row, total) for row, total in zip(rows, totals)])


@pytest.mark.parametrize("bucket_width", [1, 7, 1_000])
def test_percentiles_are_exact_for_any_bucket_width(spark, rows, bucket_width):
    rows = [row for row in rows if row[2] is not None] + [("alone", 0, 5)]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "greatest": 100}
    expected = []
    for group in group_by_key(rows):
        values = sorted(value for _, _, value in group)
        percentile_values = (
            values[math.ceil(pct * len(values) / 100) - 1]
            for pct in percentiles.values()
        )
        expected.append((group[0][0], len(values), *percentile_values))
    result_df = exact_percentiles(
        make_dataframe(spark, SCHEMA, rows), ["key"], "value", percentiles, bucket_width
    )
    assert_same_rows(result_df, expected)


def test_find_roots_handles_long_chains(spark):
    chain = [(node, node - 1, 0, node) for node in range(1, 301)]
    star = [(node, 1_000, 1_000, 1) for node in range(1_001, 1_100)]
    edges_df = make_dataframe(spark, "node int, parent int", chain + star)
    assert_same_rows(find_roots(edges_df), chain + star)


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (200, 200),
        (50, 99),
    ]
    expected = [
        *((node, 0) for node in path),
        *((node, 50) for node in range(50, 100)),
        (200, 200),
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, "a int, b int", edges)), expected
    )
