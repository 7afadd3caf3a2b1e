"""Date and hour spines for filling in periods with no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.config import DayRange
from tallydesk.functions.clock import SECONDS_PER_HOUR


def single_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, used as the only group of a report without grouping keys."""
    return spark.range(1, numPartitions=1).drop("id")


def for_each_day(df: DataFrame, days: DayRange, day_col: str = "day") -> DataFrame:
    """Repeat each row of ``df`` once per day in the range. An empty range returns no rows."""
    spine = df.withColumn(
        day_col, F.explode(F.sequence(F.lit(days.start), F.lit(days.last)))
    )
    return spine if days else spine.limit(0)


def day_spine(spark: SparkSession, days: DayRange, day_col: str = "day") -> DataFrame:
    """Return one row per day in the range."""
    return for_each_day(single_row(spark), days, day_col)


def for_each_hour(df: DataFrame, days: DayRange, zone: str) -> DataFrame:
    """Repeat each row of ``df`` once per elapsed hour of the local days, adding ``hour_start``."""
    start, end = (int(bound.timestamp()) for bound in days.bounds(zone))
    last_hour = max(start, end - SECONDS_PER_HOUR)
    epoch_seconds = F.explode(
        F.sequence(F.lit(start), F.lit(last_hour), F.lit(SECONDS_PER_HOUR))
    )
    spine = df.withColumn("hour_start", epoch_seconds)
    spine = spine.withColumn("hour_start", F.timestamp_seconds("hour_start"))
    return spine if days else spine.limit(0)


def hour_spine(spark: SparkSession, days: DayRange, zone: str) -> DataFrame:
    """Return one row per elapsed hour of the local days."""
    return for_each_hour(single_row(spark), days, zone)
