"""Full-refresh jobs that read the stored tables and overwrite their previous output."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE, DayRange
from tallydesk.models.backlog import forecast_backlog
from tallydesk.models.backlog_ranges import TRIAL_WEEKS, forecast_ranges
from tallydesk.operators import names, reconciliation
from tallydesk.operators.dispatch import dispatch_plan
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse


def merge_name_spellings(warehouse: Warehouse, tickets: DataFrame) -> DataFrame:
    """Publish ``cleaned/tickets`` with canonical names; publish and return ``name_spellings``."""
    spellings = materialize(names.name_spellings(tickets))
    warehouse.publish("cleaned/tickets", names.with_canonical_names(tickets, spellings))
    return warehouse.publish("name_spellings", spellings)


def reconcile_phone_sources(
    warehouse: Warehouse,
    contacts: DataFrame,
    metrics: DataFrame,
    queues: DataFrame,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Publish the mismatched cells, then publish and return the daily ``phone_agreement``."""
    comparison = materialize(reconciliation.compare_cells(contacts, metrics, zone))
    mismatches = comparison.filter(F.col("verdict") != reconciliation.AGREEING)
    warehouse.publish("phone_disagreements", mismatches, sort_by=comparison.columns[:4])
    return warehouse.publish(
        "phone_agreement", reconciliation.daily_agreement(comparison, queues)
    )


def publish_backlog_forecast(
    warehouse: Warehouse,
    tickets: DataFrame,
    cutoff: date,
    horizon_days: int,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Publish and return ``backlog_forecast`` for ``horizon_days`` from the start of ``cutoff``."""
    horizon = DayRange(cutoff, cutoff + timedelta(days=horizon_days))
    return warehouse.publish(
        "backlog_forecast", forecast_backlog(tickets, horizon, zone)
    )


def publish_backlog_forecast_intervals(
    warehouse: Warehouse,
    tickets: DataFrame,
    cutoff: date,
    horizon_days: int,
    zone: str = TIMEZONE,
    backtest_weeks: int = TRIAL_WEEKS,
) -> DataFrame:
    """Publish and return ``backlog_forecast_ranges``, based on ``backtest_weeks`` of backtests."""
    intervals = forecast_ranges(
        tickets,
        DayRange(cutoff, cutoff + timedelta(days=horizon_days)),
        backtest_weeks,
        zone,
    )
    return warehouse.publish("backlog_forecast_ranges", intervals)


def publish_dispatch_plan(warehouse: Warehouse, tickets: DataFrame) -> DataFrame:
    """Publish and return the ``dispatch_plan`` table, including tickets without a candidate."""
    return warehouse.publish("dispatch_plan", dispatch_plan(tickets))
