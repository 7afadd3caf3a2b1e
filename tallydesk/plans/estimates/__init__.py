"""Approximate aggregations using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import sketches
from tallydesk.operators.contacts import filter_by_queues
from tallydesk.sources.inputs import read_input
from tallydesk.sources.tables import Warehouse


def approx_ttr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution-time quantiles per project and component from stored daily sketches."""
    daily_sketches = sketches.daily_ttr_summaries(
        read_input(spark, data_dir, "tickets")
    )
    return sketches.ttr_quantiles(
        Warehouse.scratch(spark).publish("ttr_summaries", daily_sketches)
    )


def approx_distinct_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organizations per day, week and month from stored daily sketches."""
    daily_sketches = sketches.daily_organization_summaries(
        read_input(spark, data_dir, "tickets")
    )
    stored_sketches = Warehouse.scratch(spark).publish(
        "organization_summaries", daily_sketches
    )
    return sketches.distinct_organizations(stored_sketches)


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active agents per queue over a rolling four-week window."""
    queues = read_input(spark, data_dir, "queues")
    return sketches.active_agents(
        filter_by_queues(read_input(spark, data_dir, "contacts"), queues)
    )


def approx_trouble_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (organization, component) pairs by their share of all tickets."""
    return sketches.frequent_organization_components(
        read_input(spark, data_dir, "tickets")
    )
