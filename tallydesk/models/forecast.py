"""Forecast hourly contacts per queue from weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE, DayRange
from tallydesk.functions.clock import (
    in_day_range,
    hour_since,
    local_day,
    local_hour,
    iso_weekday,
)
from tallydesk.operators.contacts import count_contacts, filter_by_queues
from tallydesk.operators.spines import for_each_hour

# Prior strength: a queue's history outweighs the pooled pattern above this many contacts per slot.
PATTERN_WEIGHT = 50.0

_SLOT = ("week_day", "local_hour")


def hourly_series(
    contacts: DataFrame, queues: DataFrame, days: DayRange, zone: str = TIMEZONE
) -> DataFrame:
    """Count ``actual`` contacts per queue and hour of ``days``, filling empty hours with 0."""
    counts = count_contacts(
        filter_by_queues(contacts, queues).filter(
            in_day_range("queued_at", days, zone)
        ),
        "queue_id",
        hour_since("queued_at", days.bounds(zone)[0]).alias("hour_start"),
        name="actual",
    )
    spine = for_each_hour(queues.select("queue_id"), days, zone)
    return spine.join(counts, ["queue_id", "hour_start"], "left").fillna(0, ["actual"])


def _with_slot(hours: DataFrame, zone: str) -> DataFrame:
    slot = iso_weekday(local_day("hour_start", zone)), local_hour("hour_start", zone)
    return hours.withColumns(dict(zip(_SLOT, slot, strict=True)))


def fit_weekly_rates(series: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Estimate expected contacts (``forecast``) per queue and hour of the week.

    A low-volume queue's history is mostly noise, so each estimate is shrunk towards the pooled
    pattern of all queues, scaled to the queue's volume. The result is the posterior mean of a
    Poisson rate with a gamma prior.
    """
    slots = (
        _with_slot(series, zone)
        .groupBy("queue_id", *_SLOT)
        .agg(F.sum("actual").alias("seen"), F.count("*").alias("hours"))
        .withColumn("seen_by_all", F.sum("seen").over(Window.partitionBy(*_SLOT)))
    )
    window = Window.partitionBy("queue_id")
    queue_share = F.try_divide(
        F.sum("seen").over(window), F.sum("seen_by_all").over(window)
    )
    expected = F.col("expected")
    adjustment = (F.col("seen") + PATTERN_WEIGHT) / (expected + PATTERN_WEIGHT)
    return slots.withColumn("expected", queue_share * F.col("seen_by_all")).select(
        "queue_id", *_SLOT, (expected / F.col("hours") * adjustment).alias("forecast")
    )


def forecast_hours(
    rates: DataFrame, hours: DataFrame, zone: str = TIMEZONE
) -> DataFrame:
    """Add ``forecast`` for each ``queue_id`` and ``hour_start``, or 0 if no rate was fitted."""
    joined = _with_slot(hours, zone).join(rates, ["queue_id", *_SLOT], "left")
    return joined.select(*hours.columns, "forecast").fillna(0.0, ["forecast"])
