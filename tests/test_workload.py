"""Tests for service clocks, backlog forecasting, ticket dispatch and streaming triage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.config import DayRange
from tallydesk.models import outcomes
from tallydesk.models.backlog import forecast_backlog
from tallydesk.models.triage import TriageModels
from tallydesk.operators import ordered
from tallydesk.operators.dispatch import dispatch_plan
from tallydesk.operators.history import get_latest_versions, service_clocks
from tallydesk.operators.tickets import usable_resolutions
from tallydesk.plans import live, predictions, schedule
from tallydesk.sources.inputs import append_input, read_input, stream_input
from tallydesk.streaming.triage import TRIAGE_COLUMNS, IntakeTriage
from tests.compare import assert_same_rows, collect_rows
from tests.rows import parse_local_time, make_dataframe, make_ticket
from tests.stops import stopped_while_writing


@pytest.fixture
def large_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.mark.parametrize("crowded_rows", [2, ordered.CROWDED_ROWS])
def test_service_clock_pauses_stops_and_resumes(uncoalesced, monkeypatch, crowded_rows):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", crowded_rows)
    versions = [
        ("paused", "11-01 00:00", None, "Ana"),
        ("paused", "11-01 20:00", "Waiting for Customer", "Ana"),
        ("paused", "11-03 00:00", "Open", "Bo"),
        ("paused", "11-03 10:00", "Resolved", "Cy"),
        ("on target", "11-01 00:00", "Open", "Ana"),
        ("on target", "11-02 00:00", "Open", "Bo"),
        ("on target", "11-02 00:00", "Resolved", "Bo"),
        ("on target", "11-06 00:00", "Reopened", "Bo"),
        ("reopened", "11-01 00:00", "Open", "Ana"),
        ("reopened", "11-02 00:00", "Resolved", "Ana"),
        ("reopened", "11-05 00:00", "Reopened", None),
    ]
    rows = [
        make_ticket(
            key,
            update_id=n,
            updated=f"2023-{time}",
            status_snapshot=status,
            assignee=assignee,
        )
        for n, (key, time, status, assignee) in enumerate(versions)
    ]
    rows += [rows[0], make_ticket("undated", update_id=98)]
    rows += [
        make_ticket("closed", update_id=99, updated="2023-11-01", resolved="2023-11-01")
    ]
    updates_df = make_dataframe(uncoalesced, "ticket_updates", rows[::-1])
    assert_same_rows(
        service_clocks(updates_df, parse_local_time("2023-11-06"), timedelta(hours=24)),
        [
            (
                "paused",
                "stopped",
                30.0,
                28.0,
                parse_local_time("2023-11-03 04:00"),
                "Bo",
            ),
            ("on target", "stopped", 24.0, 0.0, None, None),
            (
                "reopened",
                "running",
                49.0,
                0.0,
                parse_local_time("2023-11-05 00:00"),
                None,
            ),
            ("closed", "stopped", 0.0, 0.0, None, None),
        ],
    )


def test_forecast_is_exact_for_constant_rates_and_ignores_post_cutoff_data(spark):
    # Three tickets per day: one resolved immediately, one after two days and one left open.
    cutoff, rows = date(2023, 10, 23), []
    for age in range(1, 81):
        day = cutoff - timedelta(days=age)
        rows += [
            make_ticket("", created=f"{day} 23:59", resolved=resolved and str(resolved))
            for resolved in (day - timedelta(days=1), day + timedelta(days=2), None)
        ]
    rows[-1]["resolved"] = parse_local_time("2023-10-24")
    rows += [
        make_ticket("", created="2023-10-23", project=project)
        for project in ("10000", "new")
    ] * 9
    rows += [
        make_ticket("", created="2023-10-01", project=None),
        make_ticket("undated"),
    ]
    assert_same_rows(
        forecast_backlog(
            make_dataframe(spark, "tickets", rows), DayRange(cutoff, date(2023, 10, 26))
        ),
        [
            ("10000", date(2023, 10, 23), 90, 81, 83.0, 81.0),
            ("10000", date(2023, 10, 24), 88, 79, 84.0, 80.0),
            ("10000", date(2023, 10, 25), 88, 79, 85.0, 80.0),
        ],
    )


def test_forecast_squared_error_is_at_most_quarter_of_naive_baseline(spark, large_dir):
    cutoff = F.lit(schedule.MODEL_CUTOFF)
    open_at_cutoff = (F.col("created") < cutoff) & F.coalesce(
        F.col("resolved") >= cutoff, F.lit(True)
    )
    baseline_df = (
        read_input(spark, large_dir, "tickets")
        .where(open_at_cutoff)
        .groupBy("project")
        .count()
    )
    forecast_df = predictions.backlog_forecast(spark, large_dir).join(
        baseline_df, "project"
    )
    forecast_pdf = forecast_df.orderBy("project", "day").toArrow().to_pandas()
    for actual_col, predicted_col in (
        ("actual", "forecast"),
        ("actual_old", "forecast_old"),
    ):
        forecast_sse, baseline_sse = (
            ((forecast_pdf[actual_col] - forecast_pdf[name]) ** 2).sum()
            for name in (predicted_col, "count")
        )
        assert forecast_sse <= 0.25 * baseline_sse
    assert forecast_pdf.forecast_old.between(0, forecast_pdf.forecast).all()
    assert forecast_pdf.groupby("project").forecast_old.is_monotonic_decreasing.all()


def make_resolved_ticket(assignee: str, component: str | None) -> dict:
    return make_ticket(
        "", assignee=assignee, component=component, status_snapshot="Resolved"
    )


def test_dispatch_reserves_shared_agent_for_component_with_no_other_candidates(spark):
    rows = [
        make_resolved_ticket("Ana", None),
        make_resolved_ticket("Ana", "Login"),
        make_resolved_ticket("Bo", "Login"),
    ]
    rows += [
        make_ticket("held", assignee="Bo"),
        make_ticket("done", resolved="2023-09-01"),
    ]
    rows += [make_ticket(f"N{n}") for n in range(3)] + [
        make_ticket("X", component="Other")
    ]
    rows += [
        make_ticket(f"L{n}", component="Login", status_snapshot="Open")
        for n in range(2)
    ]
    assert_same_rows(
        dispatch_plan(make_dataframe(spark, "tickets", rows)),
        [(f"N{n}", 1, "Ana", 0, 3) for n in range(3)]
        + [(f"L{n}", 2, "Bo", 1, 3) for n in range(2)]
        + [("X", 0, None, None, None)],
    )


def test_dispatch_balances_load_with_overlapping_skills_regardless_of_row_order(spark):
    rng = random.Random(1)
    agents_by_component = defaultdict(set)
    agents = [f"person {n}" for n in range(25)]
    components = [None, *"abcdefg"]
    for agent in agents * 2:
        agents_by_component[rng.choice(components)].add(agent)
    initial_load = Counter(rng.choices(agents, range(25), k=700))
    unassigned = {f"HD-{n}": rng.choice(components + ["a"] * 4) for n in range(900)}
    rows = [
        make_resolved_ticket(agent, component)
        for component in components
        for agent in agents_by_component[component]
    ]
    rows += [make_ticket("", assignee=agent) for agent in initial_load.elements()]
    rows += [
        make_ticket(key, component=component) for key, component in unassigned.items()
    ]

    plan = collect_rows(dispatch_plan(make_dataframe(spark, "tickets", rows)))
    final_load = initial_load + Counter(row[2] for row in plan)
    assert sorted(row[0] for row in plan) == sorted(unassigned)
    for key, candidate_count, agent, load_before, load_after in plan:
        candidates = agents_by_component[unassigned[key]]
        assert agent in candidates and candidate_count == len(candidates)
        assert (load_before, load_after) == (initial_load[agent], final_load[agent])
        assert min(final_load[candidate] for candidate in candidates) >= load_after - 1
    assert_same_rows(
        dispatch_plan(make_dataframe(spark, "tickets", rows[::-1]).repartition(3)), plan
    )


def test_triage_scores_exactly_once_with_out_of_order_updates_and_restart(
    spark, warehouse, tmp_path
):
    training_rows = [
        make_resolved_ticket(assignee, component)
        | {
            "created": parse_local_time("2023-09-01"),
            "resolved": parse_local_time(resolved_at),
        }
        for assignee, component, resolved_at in [
            ("Ana", "a", "2023-09-01 01:00"),
            ("Bo", "b", "2023-09-05"),
        ]
    ]
    TriageModels.fit(make_dataframe(spark, "tickets", training_rows * 9)).save(
        f"{tmp_path}/models"
    )
    models = TriageModels.load(f"{tmp_path}/models")
    input_dir = f"{tmp_path}/inbox"

    def make_update(update_id, key, day, component, created="2023-10-23"):
        timestamps = {"received_at": f"2023-10-{day}", "created": created}
        return make_ticket(key, update_id=update_id, component=component, **timestamps)

    def run_stream(*rows):
        if rows:
            append_input(
                make_dataframe(spark, "ticket_updates", rows),
                input_dir,
                "ticket_updates",
            )
        job = IntakeTriage(warehouse, models, since=parse_local_time("2023-10-23"))
        stream_df = stream_input(spark, input_dir, "ticket_updates")
        job.start({"ticket_updates": stream_df}, availableNow=True).awaitTermination()

    first_updates = [
        make_update(1, "HD-1", 24, "a"),
        make_update(9, "HD-2", 24, "b"),
        make_update(7, "X", 26, None),
    ]
    ineligible_updates = [
        make_update(3, "HD-3", 24, "a", "2023-10-22 23:59"),
        make_update(4, "HD-4", 24, "a", None),
    ]
    run_stream(
        first_updates[0],
        make_update(2, "HD-1", 24, "b"),
        make_update(5, "HD-2", 25, "a"),
        *ineligible_updates,
    )
    with stopped_while_writing("intake_triage"):
        run_stream(
            *first_updates,
            make_update(6, "HD-3", 25, "a"),
            make_update(8, "HD-4", 25, "a"),
        )
    run_stream()
    actual_df = spark.read.parquet(f"{warehouse.path}/intake_triage").select(
        *TRIAGE_COLUMNS
    )
    expected = models.score(
        make_dataframe(spark, "ticket_updates", first_updates)
    ).select(*TRIAGE_COLUMNS)
    fast_ticket, slow_ticket, _ = expected = sorted(collect_rows(expected))
    assert_same_rows(actual_df, expected)
    assert (
        fast_ticket[2] < slow_ticket[2]
        and fast_ticket[3] < slow_ticket[3]
        and (fast_ticket[4], slow_ticket[4]) == ("Ana", "Bo")
    )


def test_triage_outperforms_training_mean_baseline_on_final_outcomes(spark, large_dir):
    cutoff = F.lit(schedule.MODEL_CUTOFF)
    tickets_df = read_input(spark, large_dir, "tickets")
    latest_df = get_latest_versions(
        read_input(spark, large_dir, "ticket_updates")
    ).drop("update_id")
    eval_df = live.stream_intake_triage(spark, large_dir).join(latest_df, "ticket_key")

    def mse_ratio(label_fn, time_col, label_col, prediction_col) -> float:
        training_mean = (
            label_fn(tickets_df.where(F.col(time_col) < cutoff))
            .agg(F.avg(label_col))
            .first()[0]
        )
        actual, predicted = np.array(
            label_fn(eval_df).select(label_col, prediction_col).collect()
        ).T
        return (
            math.dist(actual, predicted) / np.linalg.norm(actual - training_mean)
        ) ** 2

    log_hours_cols = F.log1p("ttr_hours"), F.log1p("predicted_hours")
    risk_cols = F.col("stayed_open").cast("int"), F.col("risk")
    assert mse_ratio(usable_resolutions, "resolved", *log_hours_cols) <= 0.85
    assert mse_ratio(outcomes.with_stayed_open, "created", *risk_cols) <= 0.95
