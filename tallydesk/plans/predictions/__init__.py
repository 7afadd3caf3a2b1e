"""Train models on historical data, score later records and return predictions with actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.config import KNOWN_CHANNELS, DayRange
from tallydesk.jobs.upkeep import (
    publish_backlog_forecast,
    publish_backlog_forecast_intervals,
)
from tallydesk.models import channels, forecast, outcomes, routing, segments
from tallydesk.operators.tickets import usable_resolutions
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input
from tallydesk.sources.scratch import scratch_folder
from tallydesk.sources.tables import Warehouse


def _is_before_cutoff(timestamp_col: str = "created") -> Column:
    return F.col(timestamp_col) < F.lit(schedule.MODEL_CUTOFF)


def _save_and_reload(
    spark: SparkSession, model: outcomes.IntakeModel, model_dir: str | None
) -> outcomes.IntakeModel:
    path = model_dir or scratch_folder(spark, "model")
    model.save(path)
    return outcomes.IntakeModel.load(path)


def contact_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly contacts for every standard queue."""
    contacts, queues = (
        read_input(spark, data_dir, name) for name in ("contacts", "queues")
    )
    training_days = DayRange(schedule.HISTORY.start, schedule.FORECAST_DAYS.start)
    rates = forecast.fit_weekly_rates(
        forecast.hourly_series(contacts, queues, training_days)
    )
    next_week = forecast.hourly_series(contacts, queues, schedule.FORECAST_DAYS)
    return forecast.forecast_hours(rates, next_week)


def backlog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three weeks of backlog per project, including how many current tickets stay open."""
    tickets = read_input(spark, data_dir, "tickets")
    forecast_window = schedule.MODEL_CUTOFF_DAY, schedule.BACKLOG_FORECAST_DAYS
    return publish_backlog_forecast(Warehouse.scratch(spark), tickets, *forecast_window)


def backlog_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prediction intervals for the backlog forecast by backtesting on earlier weeks."""
    tickets = read_input(spark, data_dir, "tickets")
    forecast_window = schedule.MODEL_CUTOFF_DAY, schedule.BACKLOG_FORECAST_DAYS
    return publish_backlog_forecast_intervals(
        Warehouse.scratch(spark), tickets, *forecast_window
    )


def ttr_prediction(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict at intake how long a ticket will take to resolve."""
    tickets = read_input(spark, data_dir, "tickets")
    fitted = outcomes.fit_resolution_time(tickets.filter(_is_before_cutoff("resolved")))
    model = _save_and_reload(spark, fitted, model_dir)
    holdout = usable_resolutions(tickets.filter(~_is_before_cutoff()))
    return outcomes.predict_resolution_time(model, holdout).select(
        "ticket_key", F.col("ttr_hours").alias("actual_hours"), "predicted_hours"
    )


def overnight_open_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict at intake which tickets will still be open at the end of their creation day."""
    tickets = read_input(spark, data_dir, "tickets")
    model = _save_and_reload(
        spark,
        outcomes.fit_overnight_risk(tickets.filter(_is_before_cutoff())),
        model_dir,
    )
    holdout = outcomes.with_stayed_open(tickets.filter(~_is_before_cutoff()))
    return outcomes.predict_overnight_risk(model, holdout).select(
        "ticket_key", "stayed_open", "risk"
    )


def missing_channel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ticket channels, and score a labelled holdout set to measure accuracy."""
    tickets = read_input(spark, data_dir, "tickets")
    model = channels.fit_channel_model(tickets.filter(_is_before_cutoff()))
    is_holdout = F.col("channel").isin(*KNOWN_CHANNELS) & ~_is_before_cutoff()
    scored = channels.predict_channels(
        model, tickets.filter(F.col("channel").isNull() | is_holdout)
    )
    return scored.select("ticket_key", "channel", "guess")


def assignee_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three assignees for each new ticket."""
    tickets = read_input(spark, data_dir, "tickets")
    model = routing.fit_shortlists(tickets.filter(_is_before_cutoff()))
    saved_model = Warehouse.scratch(spark).publish("assignee_shortlists", model)
    suggestions = routing.suggest_assignees(
        saved_model, tickets.filter(~_is_before_cutoff())
    )
    return suggestions.select("ticket_key", "choice_no", "suggested", "assignee")


def organization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customer organizations by their support channel mix."""
    channel_mix = segments.channel_mix(read_input(spark, data_dir, "tickets"))
    return segments.segment_organizations(channel_mix)
