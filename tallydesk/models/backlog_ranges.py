"""Estimate prediction intervals for the backlog forecast by backtesting.

Each backtest (*trial*) reruns the forecast from the same weekday of an earlier week, using only the
data available then, and is compared with the actual backlog up to the real forecast's cutoff. The
tickets are scanned once, and all backtests are fitted concurrently on the resulting cohorts.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE, DayRange
from tallydesk.models.backlog import forecast_cohorts, ticket_cohorts
from tallydesk.session import run_concurrently
from tallydesk.sources.scratch import materialize

TRIAL_WEEKS = 5


def trial_periods(days: DayRange, weeks: int) -> list[DayRange]:
    """Return ``days`` shifted back by 1 to ``weeks`` weeks, each truncated at ``days.start``."""
    shifts = (timedelta(weeks=lag) for lag in range(1, weeks + 1))
    return [
        DayRange(days.start - shift, min(days.end - shift, days.start))
        for shift in shifts
    ]


def _by_lead(cohorts: DataFrame, days: DayRange) -> DataFrame:
    horizon = F.datediff("day", F.lit(days.start)) + 1
    return forecast_cohorts(cohorts, days).withColumn("days_ahead", horizon)


def with_ranges(forecast: DataFrame, backtests: DataFrame) -> DataFrame:
    """Add ``low`` and ``high`` bounds from each project's maximum absolute backtest error.

    Errors at shorter horizons count too, so the interval never narrows with the horizon, except
    that ``low`` is clipped at 0. ``trials`` counts the backtests that cover each ``days_ahead``.
    A project with too little history for any backtest has null bounds.
    """
    errors = backtests.groupBy("project", "days_ahead").agg(
        F.count("*").alias("trials"),
        F.max(F.abs(F.col("actual") - F.col("forecast"))).alias("miss"),
    )
    margin = F.max("miss").over(Window.partitionBy("project").orderBy("days_ahead"))
    low = F.col("forecast") - F.col("margin")
    return (
        forecast.join(errors, ["project", "days_ahead"], "left")
        .withColumn("margin", margin)
        .select(
            *("project", "day", "days_ahead", "actual", "forecast"),
            F.when(low < 0, 0.0).otherwise(low).alias("low"),
            (F.col("forecast") + F.col("margin")).alias("high"),
            F.zeroifnull("trials").alias("trials"),
        )
    )


def forecast_ranges(
    tickets: DataFrame, days: DayRange, weeks: int = TRIAL_WEEKS, zone: str = TIMEZONE
) -> DataFrame:
    """Forecast each project's backlog with prediction intervals from ``weeks`` weekly backtests.

    Only ``actual`` depends on events on or after ``days.start``.
    """
    if weeks < 1:
        raise ValueError("a range needs at least one week of trials")
    cohorts = materialize(ticket_cohorts(tickets, zone))
    tasks = [
        partial(_by_lead, cohorts, period)
        for period in (days, *trial_periods(days, weeks))
    ]
    forecast, *backtests = run_concurrently(tickets.sparkSession, tasks)
    return with_ranges(forecast, reduce(DataFrame.unionByName, backtests))
