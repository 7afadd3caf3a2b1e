"""Forecast each project's backlog with a discrete-time survival model.

A ticket's *hazard* is its probability of being resolved on a day, given that it is still open. It
falls steeply with age, so an old backlog shrinks slowly while most new tickets are resolved within
days. The hazard is the product of a baseline rate for the age, a weekday factor and a project
factor. It is applied day by day to the currently open tickets and the expected arrivals.

Tickets are aggregated into *cohorts* by project, creation day and resolution day in a single scan.
The size of every downstream table is bounded by the number of projects and days.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE, DayRange
from tallydesk.functions.clock import local_day, iso_weekday
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.spines import for_each_day
from tallydesk.sources.scratch import materialize

HISTORY_WEEKS = 8
# Pseudo-count added to both observed and expected resolutions to shrink each factor towards 1.
PRIOR_RESOLUTIONS = 20
# Width ratio between consecutive age bands; the first few bands each cover a single day.
BAND_GROWTH = 1.25


def _exact_sum(value: Column | str) -> Column:
    """Sum as decimals so that the result is deterministic regardless of row order."""
    return F.sum(F.round(value, 12).cast("decimal(28,12)")).cast("double")


def _expand_cohorts_by_day(cohorts: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per cohort and day from its creation, with age ``band`` and ``week_day``."""
    age = F.datediff("day", "created_day")
    band = F.floor(F.log(BAND_GROWTH, age + 1))
    cohort_days = for_each_day(cohorts, days).filter(age >= 0)
    return cohort_days.withColumns({"band": band, "week_day": iso_weekday("day")})


def _is_open_at_day_start(day: Column | date) -> Column:
    return ~all_not_null("resolved_day") | (F.col("resolved_day") >= F.lit(day))


def ticket_cohorts(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """The ``tickets`` per project and pair of days. None is resolved before it was created."""
    created = local_day("created", zone)
    resolved = F.when(
        all_not_null("resolved"), F.greatest(local_day("resolved", zone), created)
    )
    return (
        tickets.filter(all_not_null("project", "created"))
        .groupBy(
            "project", created.alias("created_day"), resolved.alias("resolved_day")
        )
        .agg(F.count("*").alias("tickets"))
    )


def censor_cohorts(cohorts: DataFrame, cutoff: date) -> DataFrame:
    """Right-censor the cohorts, discarding creations and resolutions on or after ``cutoff``."""
    resolved = F.when(F.col("resolved_day") < cutoff, F.col("resolved_day"))
    before_cutoff = cohorts.filter(F.col("created_day") < cutoff)
    grouped = before_cutoff.groupBy(
        "project", "created_day", resolved.alias("resolved_day")
    )
    return grouped.agg(F.sum("tickets").alias("tickets"))


@dataclass(frozen=True)
class Hazards:
    """Baseline ``hazard`` per age ``band``, with correction factors by band and one covariate."""

    by_age: DataFrame
    corrections: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, cohorts: DataFrame, history: DayRange) -> Hazards:
        """Estimate hazards from every day of ``history`` on which a ticket was open."""
        resolutions = F.when(
            F.col("resolved_day") == F.col("day"), F.col("tickets")
        ).otherwise(0)
        exposures = materialize(
            _expand_cohorts_by_day(
                cohorts.filter(_is_open_at_day_start(history.start)), history
            )
            .filter(_is_open_at_day_start(F.col("day")))
            .groupBy("project", "band", "week_day")
            .agg(F.sum("tickets").alias("exposed"), F.sum(resolutions).alias("ended"))
        )
        rate = F.sum("ended") / F.sum("exposed")
        hazards = cls(materialize(exposures.groupBy("band").agg(rate.alias("hazard"))))
        expected = _exact_sum(F.col("exposed") * F.col("hazard"))
        factor = (F.sum("ended") + PRIOR_RESOLUTIONS) / (expected + PRIOR_RESOLUTIONS)
        for covariate in ("week_day", "project"):
            correction = (
                hazards.apply(exposures)
                .groupBy("band", covariate)
                .agg(factor.alias("factor"))
            )
            hazards = cls(
                hazards.by_age, (*hazards.corrections, materialize(correction))
            )
        return hazards

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``hazard`` column, defaulting to 0 for age bands not seen in training."""
        df = df.join(self.by_age, "band", "left").fillna({"hazard": 0.0})
        for correction in self.corrections:
            corrected = F.least(
                F.col("hazard") * F.coalesce("factor", F.lit(1.0)), F.lit(1.0)
            )
            df = df.join(correction, correction.drop("factor").columns, "left")
            df = df.withColumn("hazard", corrected).drop("factor")
        return df


def expected_arrivals(cohorts: DataFrame, days: DayRange) -> DataFrame:
    """Forecast daily arrivals per project as a same-weekday average with a one-week half-life."""
    weeks_ago = F.ceil(F.datediff(F.lit(days.start), "created_day") / 7)
    weight = F.when(
        weeks_ago <= HISTORY_WEEKS, F.pow(0.5, weeks_ago) / (1 - 0.5**HISTORY_WEEKS)
    )
    averages = cohorts.groupBy(
        "project", iso_weekday("created_day").alias("week_day")
    ).agg(_exact_sum(weight * F.col("tickets")).alias("tickets"))
    spine = for_each_day(cohorts.select("project").distinct(), days, "created_day")
    return (
        spine.withColumn("week_day", iso_weekday("created_day"))
        .join(averages, ["project", "week_day"], "left")
        .select("project", "created_day", F.zeroifnull("tickets").alias("tickets"))
    )


def project_backlog(censored: DataFrame, days: DayRange) -> DataFrame:
    """Forecast open tickets per project and ``day``, in total and for those predating ``days``.

    ``censored`` holds the cohorts as of ``days.start``.
    """
    history = DayRange(days.start - timedelta(weeks=HISTORY_WEEKS), days.start)
    open_cohorts = censored.filter(~all_not_null("resolved_day")).drop("resolved_day")
    cohorts = open_cohorts.unionByName(expected_arrivals(censored, days))
    cohort_window = Window.partitionBy("project", "created_day").orderBy("day")
    remaining = F.col("tickets") * F.product(1 - F.col("hazard")).over(cohort_window)
    preexisting = F.when(F.col("created_day") < days.start, F.col("left")).otherwise(0)
    return (
        Hazards.fit(censored, history)
        .apply(_expand_cohorts_by_day(cohorts, days))
        .withColumn("left", remaining)
        .groupBy("project", "day")
        .agg(
            _exact_sum("left").alias("forecast"),
            _exact_sum(preexisting).alias("forecast_old"),
        )
    )


def forecast_cohorts(cohorts: DataFrame, days: DayRange) -> DataFrame:
    """Compute ``forecast_backlog`` from tickets already aggregated into cohorts."""
    preexisting = F.when(F.col("created_day") < days.start, F.col("tickets"))
    actual = (
        _expand_cohorts_by_day(cohorts.filter(_is_open_at_day_start(days.start)), days)
        .filter(_is_open_at_day_start(F.date_add("day", 1)))
        .groupBy("project", "day")
        .agg(F.sum("tickets").alias("actual"), F.sum(preexisting).alias("actual_old"))
    )
    forecast = project_backlog(censor_cohorts(cohorts, days.start), days)
    return actual.join(forecast, ["project", "day"], "right").fillna(0)


def forecast_backlog(
    tickets: DataFrame, days: DayRange, zone: str = TIMEZONE
) -> DataFrame:
    """Return the end-of-day backlog forecast alongside the ``actual`` backlog in ``tickets``.

    Every project with a ticket created before ``days.start`` gets one row per day. The forecast
    uses no events on or after that date.
    """
    return forecast_cohorts(materialize(ticket_cohorts(tickets, zone)), days)
