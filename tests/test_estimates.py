"""Tests that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

from pyspark.sql import functions as F

from tallydesk.operators import sketches
from tallydesk.operators.scorecards import quality_sample
from tallydesk.plans import estimates
from tallydesk.plans.assignees import review_sample
from tallydesk.sources.inputs import read_input
from tests.compare import assert_same_rows, collect_rows, sql_rows


def index_by_key(rows, key_length):
    index = {row[:key_length]: row[key_length:] for row in rows}
    assert len(index) == len(rows)
    return index


def is_close_count(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def make_tickets(spark, count):
    """Generate tickets created in one month, each with a unique organization and resolution time."""
    created = 1_691_000_000 + F.col("id") % 20 * 86_400
    return spark.range(count).select(
        F.timestamp_seconds(created).alias("created"),
        F.timestamp_seconds(created + F.col("id") * 3_600).alias("resolved"),
        F.col("id").cast("string").alias("organization"),
        F.lit("Resolved").alias("status_snapshot"),
        *(F.lit("same").alias(name) for name in ("project", "component", "channel")),
    )


def test_quantiles(spark, any_dir):
    exact = sql_rows(any_dir, "sorted_resolution_hours")
    approx = index_by_key(
        collect_rows(estimates.approx_ttr_quantiles(spark, any_dir)), 3
    )
    assert approx.keys() == index_by_key(exact, 3).keys()
    for project, component, pct, hours in exact:
        size, estimate = approx[project, component, pct]
        assert size == len(hours) and hours[0] <= estimate <= hours[-1]
        assert bisect_left(hours, estimate) <= (pct + 1) * size / 100 + 1
        assert bisect_right(hours, estimate) >= (pct - 1) * size / 100 - 1
        assert (
            approx[project, component, 50][1]
            <= estimate
            <= approx[project, component, 99][1]
        )


def test_distinct_organizations(spark, any_dir):
    exact = sql_rows(any_dir, "exact_distinct_organizations")
    approx = index_by_key(
        collect_rows(estimates.approx_distinct_organizations(spark, any_dir)), 3
    )
    assert approx.keys() == index_by_key(exact, 3).keys()
    for key, (n_tickets, n_organizations) in index_by_key(exact, 3).items():
        assert approx[key][0] == n_tickets and is_close_count(
            approx[key][1], n_organizations
        )


def test_active_agents(spark, any_dir):
    exact = sql_rows(any_dir, "exact_active_agents")
    approx = index_by_key(
        collect_rows(estimates.approx_active_agents(spark, any_dir)), 2
    )
    assert approx.keys() == index_by_key(exact, 2).keys()
    for key, counts in index_by_key(exact, 2).items():
        assert all(map(is_close_count, approx[key], counts))


def test_heavy_hitters(spark, any_dir):
    exact = sql_rows(any_dir, "exact_problem_counts")
    approx = index_by_key(
        collect_rows(estimates.approx_trouble_spots(spark, any_dir)), 2
    )
    assert approx.keys() <= index_by_key(exact, 2).keys()
    for pair, (count, total) in index_by_key(exact, 2).items():
        if pair in approx:
            assert count >= 0.001 * total and approx[pair][1] == total
            assert abs(approx[pair][0] - count) <= 0.001 * total
        else:
            assert count <= 0.002 * total


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    size = 600_000
    quantile_sketches_df = sketches.daily_ttr_summaries(make_tickets(spark, size))
    distinct_sketches_df = sketches.daily_organization_summaries(
        make_tickets(spark, size)
    )
    for sketches_df in (quantile_sketches_df, distinct_sketches_df):
        assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 50_000

    for row in sketches.ttr_quantiles(quantile_sketches_df).collect():
        assert abs(row.ttr_hours / size - row.pct / 100) < 0.01
    for row in sketches.distinct_organizations(distinct_sketches_df).collect():
        assert is_close_count(row.organizations, row.n_tickets)


def test_heavy_hitters_when_pairs_exceed_sketch_capacity(spark):
    org_id = F.col("organization").cast("long")
    org_name = F.when(org_id % 480 == 0, "frequent").when(org_id % 1_020 == 1, "rare")
    tickets_df = make_tickets(spark, 480_000)
    (heavy_hitter,) = sketches.frequent_organization_components(
        tickets_df.withColumn("organization", F.coalesce(org_name, "organization"))
    ).collect()
    assert (
        heavy_hitter.organization == "frequent"
        and abs(heavy_hitter.estimate - 1_000) <= 480
    )


def test_quality_sample_is_complete_and_unbiased(spark, any_dir):
    candidates = sql_rows(any_dir, "sample_candidates")
    sample = collect_rows(review_sample(spark, any_dir))
    candidates_by_key = index_by_key(candidates, 1)
    matched_rows = [candidates_by_key[(key,)] for _, _, key, _ in sample]
    assert [row[:3] for row in matched_rows] == [
        (assignee, month, n) for assignee, month, _, n in sample
    ]
    assert len(set(matched_rows)) == len(matched_rows)
    assert_same_rows(
        [row[:3] for row in matched_rows], [c[1:4] for c in candidates if c[4] <= 3]
    )
    if matched_rows:
        mean_relative_rank = fmean(
            (rank - 0.5) / size for _, _, size, rank in matched_rows
        )
        assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(matched_rows))


def test_quality_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    tickets_df = read_input(spark, awkward_dir, "tickets")
    sample = set(collect_rows(quality_sample(tickets_df)))
    assert (
        set(collect_rows(quality_sample(tickets_df.repartition(5, "channel"))))
        == sample
    )
    assert set(collect_rows(quality_sample(tickets_df, seed=1))) != sample
