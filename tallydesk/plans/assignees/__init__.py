"""Assignee scorecards over longer periods and adjusted performance comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import resolution, scorecards
from tallydesk.operators.tickets import daily_cohorts
from tallydesk.sources.inputs import read_input


def agent_scorecard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank assignees per project and month."""
    return scorecards.monthly_scorecards(read_input(spark, data_dir, "tickets"))


def agent_rolling_close_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each assignee's rolling 7-day close rate with that of all other assignees."""
    return scorecards.weekly_close_rates(
        daily_cohorts(read_input(spark, data_dir, "tickets"))
    )


def agent_red_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignees who stayed in the red band for three or more working days."""
    return scorecards.red_streaks(daily_cohorts(read_input(spark, data_dir, "tickets")))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three closed tickets per assignee and month for quality review."""
    return scorecards.quality_sample(read_input(spark, data_dir, "tickets"))


def case_mix_adjusted_ttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each assignee's resolution speed, adjusted for ticket difficulty."""
    return resolution.case_mix_factors(read_input(spark, data_dir, "tickets"))
