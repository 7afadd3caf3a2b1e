"""Fit, save and apply the three triage models for new tickets as a single unit."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE
from tallydesk.models import outcomes, routing
from tallydesk.session import run_concurrently

# Columns available when a ticket is created.
INTAKE_COLUMNS = ("project", "channel", "component", "organization", "created")


@dataclass(frozen=True)
class TriageModels:
    """Models for resolution time, the risk of staying open overnight, and assignee routing."""

    resolution_time: outcomes.IntakeModel
    overnight_risk: outcomes.IntakeModel
    shortlists: DataFrame

    @classmethod
    def fit(
        cls, tickets: DataFrame, zone: str = TIMEZONE, cut: datetime | None = None
    ) -> TriageModels:
        """Learn from the tickets, or from those created or resolved before ``cut``."""
        created, resolved = (
            tickets.filter(F.col(timestamp_col) < F.lit(cut)) if cut else tickets
            for timestamp_col in ("created", "resolved")
        )
        tasks = [
            partial(outcomes.fit_resolution_time, resolved, zone),
            partial(outcomes.fit_overnight_risk, created, zone),
        ]
        return cls(
            *run_concurrently(tickets.sparkSession, tasks),
            routing.fit_shortlists(created),
        )

    @classmethod
    def load(cls, path: str, zone: str = TIMEZONE) -> TriageModels:
        """Load saved models. ``zone`` must match the time zone used in training."""
        return cls(
            outcomes.IntakeModel.load(f"{path}/resolution_time", zone),
            outcomes.IntakeModel.load(f"{path}/overnight_risk", zone),
            SparkSession.active().read.parquet(f"{path}/shortlists"),
        )

    def save(self, path: str) -> None:
        """Save the models under ``path``, which must not already contain any."""
        tasks = [
            partial(self.resolution_time.save, f"{path}/resolution_time"),
            partial(self.overnight_risk.save, f"{path}/overnight_risk"),
            partial(self.shortlists.write.parquet, f"{path}/shortlists"),
        ]
        run_concurrently(self.shortlists.sparkSession, tasks)

    def score(self, tickets: DataFrame) -> DataFrame:
        """Add ``predicted_hours``, ``risk`` and ``suggested`` (null if there is no candidate)."""
        with_hours = outcomes.predict_resolution_time(self.resolution_time, tickets)
        scored = outcomes.predict_overnight_risk(self.overnight_risk, with_hours)
        with_candidates = routing.with_shortlist(self.shortlists, scored)
        return with_candidates.withColumn("suggested", F.get("shortlist", 0)).drop(
            "shortlist"
        )
