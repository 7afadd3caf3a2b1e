"""Tests that models beat naive baselines on holdout data, score every row and are deterministic."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.config import KNOWN_CHANNELS
from tallydesk.models import outcomes, routing, segments
from tallydesk.plans import predictions
from tallydesk.plans.schedule import MODEL_CUTOFF
from tallydesk.sources.inputs import read_input
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.rows import parse_local_time, make_dataframe, make_ticket, write_tables

# Model name -> (prediction column, value validator, baseline SQL name). The baseline query
# returns the same rows with a naive prediction in the last column.
MODELS = {
    "ttr_prediction": (
        "predicted_hours",
        lambda x: 0 <= x < math.inf,
        "naive_resolution_times",
    ),
    "overnight_open_risk": ("risk", lambda x: 0 <= x <= 1, "naive_overnight_risks"),
    "missing_channel_fill": (
        "guess",
        lambda x: x in KNOWN_CHANNELS,
        "naive_channel_guesses",
    ),
    "assignee_suggestions": ("suggested", lambda x: x is not None, "naive_suggestions"),
    "organization_segments": ("segment", lambda x: x in range(4), "naive_segments"),
    "contact_volume_forecast": (
        "forecast",
        lambda x: 0 <= x < math.inf,
        "naive_forecast",
    ),
}


def get_validated_predictions(spark, data_dir, model_name):
    """Return model and baseline rows, asserting valid predictions and otherwise equal rows."""
    prediction_col, is_valid, baseline_sql_name = MODELS[model_name]
    result_df = getattr(predictions, model_name)(spark, data_dir)
    model_rows = collect_rows(
        result_df.select(*result_df.drop(prediction_col).columns, prediction_col)
    )
    baseline_rows = sql_rows(data_dir, baseline_sql_name)
    assert all(is_valid(row[-1]) for row in model_rows)
    assert_same_rows(
        [row[:-1] for row in model_rows], [row[:-1] for row in baseline_rows]
    )
    return model_rows, baseline_rows


def squared_error(rows, scale=float):
    return sum(
        (scale(actual) - scale(predicted)) ** 2 for *_, actual, predicted in rows
    )


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("any_dir", ["awkward", "empty"], indirect=True)
def test_every_row_has_valid_prediction(spark, any_dir, name):
    get_validated_predictions(spark, any_dir, name)


@pytest.mark.parametrize("name", MODELS)
def test_predictions_are_independent_of_row_order(spark, awkward_dir, tmp_path, name):
    query = getattr(predictions, name)
    reversed_tables = {
        table: rows[::-1] for table, rows in generate_edge_case_tables(seed=1).items()
    }
    rerun_df = query(spark, write_tables(tmp_path, **reversed_tables))
    assert set(collect_rows(rerun_df)) == set(collect_rows(query(spark, awkward_dir)))


@pytest.mark.parametrize(
    "name, scale, ratio",
    [
        ("ttr_prediction", math.log1p, 0.75),
        ("overnight_open_risk", float, 0.92),
        ("contact_volume_forecast", float, 0.85),
    ],
)
def test_numeric_models_beat_mean_baseline(spark, sample_dir, name, scale, ratio):
    model_rows, baseline_rows = get_validated_predictions(spark, sample_dir, name)
    assert squared_error(model_rows, scale) <= ratio * squared_error(
        baseline_rows, scale
    )


def test_channel_predictions_beat_most_frequent_channel_baseline(spark, sample_dir):
    def accuracy(rows):
        return fmean(predicted == channel for _, channel, predicted in rows if channel)

    model_rows, baseline_rows = get_validated_predictions(
        spark, sample_dir, "missing_channel_fill"
    )
    assert accuracy(model_rows) >= accuracy(baseline_rows) + 0.2


def test_suggestions_beat_most_frequent_assignees_baseline(spark, sample_dir):
    def top_3_accuracy(rows):
        return 3 * fmean(assignee == suggested for *_, assignee, suggested in rows)

    model_rows, baseline_rows = get_validated_predictions(
        spark, sample_dir, "assignee_suggestions"
    )
    train_df = read_input(spark, sample_dir, "tickets").filter(
        F.col("created") < MODEL_CUTOFF
    )
    assert {row[-1:] for row in model_rows} <= set(
        collect_rows(train_df.select("assignee"))
    )
    assert len({(key, suggested) for key, *_, suggested in model_rows}) == len(
        model_rows
    )
    assert top_3_accuracy(model_rows) >= top_3_accuracy(baseline_rows) + 0.3


def test_segments_explain_most_variance(spark, sample_dir):
    def within_cluster_sse(rows):
        shares_by_segment = defaultdict(list)
        for _, _, *shares, segment in rows:
            shares_by_segment[segment].append(shares)
        return sum(
            np.var(shares, axis=0).sum() * len(shares)
            for shares in shares_by_segment.values()
        )

    model_rows, baseline_rows = get_validated_predictions(
        spark, sample_dir, "organization_segments"
    )
    assert within_cluster_sse(model_rows) <= 0.3 * within_cluster_sse(baseline_rows)


def test_forecast_ignores_contacts_outside_training_window(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    excluded_times = [
        parse_local_time("2023-08-06 23:59"),
        parse_local_time("2023-11-06 00:00"),
        parse_local_time("2023-11-08 09:00"),
    ]
    tables["contacts"] += [
        (-n, "q1", "a1", time, time) for n, time in enumerate(excluded_times, start=1)
    ]
    original_df, augmented_df = (
        predictions.contact_volume_forecast(spark, data_dir).drop("actual")
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(augmented_df, collect_rows(original_df))


def test_reloaded_model_scores_unseen_feature_values(spark, tmp_path):
    train_rows = [
        make_ticket(
            f"{channel}{i}",
            channel=channel,
            created="2023-08-21 09:00",
            resolved=resolved,
        )
        for channel, resolved in [("Email", None), ("Live Chat", "2023-08-21 10:00")]
        for i in range(20)
    ]
    outcomes.fit_overnight_risk(make_dataframe(spark, "tickets", train_rows)).save(
        str(tmp_path / "model")
    )
    unseen_rows = [
        make_ticket("slow", channel="Email"),
        make_ticket("fast", channel="Live Chat"),
        {"ticket_key": ""},
    ]
    model = outcomes.IntakeModel.load(str(tmp_path / "model"))
    scored_df = model.predict(make_dataframe(spark, "tickets", unseen_rows), "risk")
    risks = dict(collect_rows(scored_df.select("ticket_key", "risk")))
    assert risks["fast"] < 0.2 < risks[""] < 0.8 < risks["slow"]


def test_models_learn_high_cardinality_component_feature(spark):
    resolved_times = "2023-08-21 10:00", "2023-08-31 09:00"
    train_rows = [
        make_ticket(
            f"{n}/{i}",
            component=str(n),
            created="2023-08-21 09:00",
            resolved=resolved_times[n % 2],
        )
        for n in range(1500)
        for i in range(2)
    ]
    tickets_df = make_dataframe(spark, "tickets", train_rows).withColumn(
        "status_snapshot", F.lit("Resolved")
    )
    scored_df = outcomes.predict_resolution_time(
        outcomes.fit_resolution_time(tickets_df), tickets_df
    )
    scored_df = outcomes.predict_overnight_risk(
        outcomes.fit_overnight_risk(tickets_df), scored_df
    )
    for component, hours, risk in collect_rows(
        scored_df.select("component", "predicted_hours", "risk")
    ):
        assert (
            (hours > 200 and risk > 0.9)
            if int(component) % 2
            else (hours < 2 and risk < 0.1)
        )


def test_segmentation_separates_groups_with_same_dominant_channel(spark):
    tickets = [
        make_ticket(f"{n}/{i}", organization=str(n), channel=channel)
        for n in range(200)
        for i, channel in enumerate(["Email"] * 6 + [KNOWN_CHANNELS[n % 4]] * 4)
    ]

    def get_segment_assignments(rows):
        segments_df = segments.segment_organizations(
            segments.channel_mix(make_dataframe(spark, "tickets", rows))
        )
        return {
            (int(row.organization) % 4, row.segment) for row in segments_df.collect()
        }

    assignments = get_segment_assignments(tickets)
    assert sorted(segment for _, segment in assignments) == [0, 1, 2, 3]
    assert get_segment_assignments(tickets[::-1]) == assignments


def test_suggests_all_assignees_when_fewer_than_shortlist_size(spark):
    train_rows = [
        make_ticket(f"T{n}", component="Login", assignee=assignee)
        for n, assignee in enumerate("BBA")
    ]
    shortlists = routing.fit_shortlists(make_dataframe(spark, "tickets", train_rows))
    suggestions_df = routing.suggest_assignees(
        shortlists, make_dataframe(spark, "tickets", [make_ticket("new")])
    )
    assert_same_rows(
        suggestions_df.select("choice_no", "suggested"), [(1, "B"), (2, "A")]
    )
