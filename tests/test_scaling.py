"""Tests for the physical plan properties that determine whether queries scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tallydesk.config import DayRange
from tallydesk.models.channels import fit_channel_model, predict_channels
from tallydesk.operators import ordered
from tallydesk.operators.backlog import backlog_ledger
from tallydesk.operators.contacts import enrich_contacts
from tallydesk.operators.history import get_latest_versions, validity_periods
from tallydesk.operators.scorecards import close_rates
from tallydesk.operators.tickets import daily_cohorts
from tallydesk.plans import catalog, schedule
from tallydesk.plans.definitions import load_sql_definition
from tallydesk.sources import pages
from tallydesk.sources.inputs import read_input
from tests.compare import assert_matches_sql
from tests.rows import make_dataframe


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_daily_scorecard_uses_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    day = DayRange.day_before(schedule.RUN_DATE)
    cohort_df = daily_cohorts(read_input(spark, sample_dir, "tickets"), days=day)
    plan = get_physical_plan(close_rates(cohort_df))
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, 1)
    assert "EqualTo(project,10000)" in plan and "GreaterThanOrEqual(created," in plan
    assert "organization" not in plan


def test_ledger_scans_once_and_pushes_down_created_or_resolved_filter(
    spark, sample_dir
):
    tickets_df = read_input(spark, sample_dir, "tickets")
    plan = get_physical_plan(
        backlog_ledger(tickets_df, schedule.LEDGER_DAYS, opening=0)
    )
    assert count_nodes(plan, "Scan parquet") == 1
    assert re.search(r"PushedFilters: .*Or\(.*\(created,.*\(resolved,", plan)


def test_pages_are_parsed_once_without_python_udfs(spark, sample_dir):
    validated_df = pages.judge_pages(
        read_input(spark, sample_dir, "issue_pages"), pages.ISSUE_PAGES
    )
    plan = get_physical_plan(daily_cohorts(pages.tickets_from_pages(validated_df)))
    assert plan.count("parseJson(concat([, body") == 1 and "Python" not in plan


def test_superseded_versions_are_dropped_before_the_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        get_latest_versions(read_input(spark, sample_dir, "ticket_updates"))
    )
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("name", ["oldest_unresolved_tickets", "review_sample"])
def test_top_n_limit_is_applied_before_the_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d, Partial",
        get_physical_plan(catalog()[name](spark, sample_dir)),
    )


def test_unskewed_ticket_histories_use_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        validity_periods(read_input(spark, sample_dir, "ticket_updates"))
    )
    assert count_nodes(plan, "Exchange") == 1


@pytest.mark.parametrize(
    "name", ["ticket_ttr", "ticket_quality_audit", "enriched_contacts"]
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, name):
    assert (
        count_nodes(get_physical_plan(catalog()[name](spark, sample_dir)), "Exchange")
        == 0
    )


def test_dimensions_are_broadcast_only_below_threshold(spark, sample_dir):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    enrich = catalog()["enriched_contacts"]
    assert (
        count_nodes(get_physical_plan(enrich(spark, sample_dir)), "BroadcastHashJoin")
        == 2
    )
    assert (
        count_nodes(
            get_physical_plan(enrich(low_threshold_session, sample_dir)),
            "BroadcastHashJoin",
        )
        == 0
    )


def test_channel_prediction_uses_sort_merge_join_only_for_large_organization_table(
    spark, sample_dir
):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    tickets_df = read_input(low_threshold_session, sample_dir, "tickets")
    plan = get_physical_plan(
        predict_channels(fit_channel_model(tickets_df), tickets_df)
    )
    assert (
        count_nodes(plan, "SortMergeJoin"),
        count_nodes(plan, "BroadcastHashJoin"),
    ) == (1, 3)


def test_hot_agent_and_queue_keys_use_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    metrics_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 1, 'q1', string(id % 500)) AS queue_id",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS agent_id",
        "sqrt(id) AS contacts_queued",
        "timestamp_seconds(id * 3600) AS hour_start",
    )
    agents_df = session.range(5_000).selectExpr(
        "string(id) AS agent_id", "'name' AS username"
    )
    enriched_df = enrich_contacts(
        metrics_df, agents_df, make_dataframe(session, "queues", [("q1", "Billing")])
    )
    assert len(enriched_df.collect()) == 90_000
    assert get_physical_plan(enriched_df).count("Join(skew=true) LeftOuter") == 2


@pytest.mark.parametrize(
    "name",
    [
        "ticket_history_build",
        "status_transitions",
        "reopen_rates",
        "agent_peak_load",
        "repeat_ticket_chains",
        "organization_pareto",
        "agent_scorecard",
    ],
)
def test_splitting_skewed_groups_preserves_results(
    uncoalesced, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 6)
    assert_matches_sql(
        catalog()[name](uncoalesced, awkward_dir),
        load_sql_definition(name),
        awkward_dir,
    )
