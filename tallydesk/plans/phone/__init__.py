"""Analyses of phone contacts and the contact centre's stored hourly metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydesk.config import EXCLUDED_QUEUES
from tallydesk.operators import contacts, staffing, volume
from tallydesk.operators.tickets import daily_cohorts
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input


def _read_queued_contacts(
    spark: SparkSession, data_dir: str, without: tuple[str, ...] = ()
) -> DataFrame:
    queues = contacts.exclude_queues(read_input(spark, data_dir, "queues"), without)
    return contacts.filter_by_queues(read_input(spark, data_dir, "contacts"), queues)


def _read_daily_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    read = partial(read_input, spark, data_dir)
    return contacts.daily_figures(read("contact_metrics"), read("queues"))


def hourly_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts in standard queues per hour, queue and agent."""
    return contacts.hourly_contacts(_read_queued_contacts(spark, data_dir))


def enriched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the hourly metrics with usernames and queue names, and filter out excluded queues."""
    read = partial(read_input, spark, data_dir)
    enriched = contacts.enrich_contacts(
        read("contact_metrics"), read("agents"), read("queues")
    )
    return contacts.exclude_queues(enriched)


def phone_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reported contacts per day and local hour."""
    return volume.phone_by_hour(_read_daily_figures(spark, data_dir), ["report_day"])


def channel_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all ticket and phone volume into one row per channel with 24 hourly columns."""
    cohorts = daily_cohorts(read_input(spark, data_dir, "tickets"))
    return volume.pivot_hours(
        volume.channel_hours(cohorts, _read_daily_figures(spark, data_dir))
    )


def queue_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's contacts by queue with the same weekday one week earlier."""
    return contacts.week_over_week(_read_daily_figures(spark, data_dir))


def contacts_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts by local hour in each site's time zone."""
    queued = _read_queued_contacts(spark, data_dir, without=EXCLUDED_QUEUES)
    return contacts.contacts_by_zone_hour(queued, schedule.SITE_ZONES)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's typical and peak volume per weekday and hour."""
    read = partial(read_input, spark, data_dir)
    return staffing.weekday_hour_profile(
        read("contacts"), read("queues"), schedule.HISTORY
    )


def queue_busiest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each queue's busiest 60-minute window per day, which may cross an hour boundary."""
    return staffing.busiest_windows(_read_queued_contacts(spark, data_dir))


def queue_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a queue's volume far exceeded its baseline for that time of the week."""
    return staffing.volume_anomalies(
        _read_queued_contacts(spark, data_dir), schedule.HISTORY
    )


def phone_ticket_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether phone volume leads or lags ticket volume on each written channel."""
    queued = _read_queued_contacts(spark, data_dir, without=EXCLUDED_QUEUES)
    tickets = read_input(spark, data_dir, "tickets")
    return volume.phone_ticket_correlation(queued, tickets, schedule.HISTORY)


def phone_agent_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contacts handled, days worked and primary queue per phone agent and week."""
    return staffing.agent_weeks(
        _read_queued_contacts(spark, data_dir), read_input(spark, data_dir, "agents")
    )


def staffing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of queues and agents that share work and must be staffed together."""
    return staffing.staffing_pools(_read_queued_contacts(spark, data_dir))
