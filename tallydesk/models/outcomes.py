"""Predict ticket outcomes at intake: resolution time and the risk of staying open overnight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE
from tallydesk.functions.clock import local_day, local_hour, iso_weekday
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.spines import single_row
from tallydesk.operators.tickets import usable_resolutions
from tallydesk.sources.scratch import materialize

RIDGE = 0.002
_NUM_HASH_FEATURES = 2**31 - 1
# Round predictions to remove the solver's floating-point noise and keep results reproducible.
_DIGITS = 6


def _feature_tokens(zone: str) -> Column:
    """Encode intake features as tokens such as ``channel=Email``; null is its own category."""
    features = {
        "project": F.col("project"),
        "channel": F.col("channel"),
        "component": F.col("component"),
        "hour": local_hour("created", zone).cast("string"),
        "week_day": iso_weekday(local_day("created", zone)).cast("string"),
    }
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )


@dataclass(frozen=True)
class IntakeModel:
    """A linear or logistic regression on ticket features. Unseen feature values are ignored."""

    pipeline: PipelineModel
    zone: str = TIMEZONE

    @classmethod
    def fit(
        cls, aggregates: DataFrame, estimator: Estimator, zone: str = TIMEZONE
    ) -> IntakeModel:
        """Fit on aggregated rows of feature tokens, label and ticket count (the sample weight).

        Aggregating identical tickets gives the same fit and bounds the size of the training set.
        Every token gets a coefficient regardless of cardinality; the feature vectors are sparse.
        """
        # One half-weight dummy example per label keeps the fit defined with no training data.
        dummy_rows = single_row(aggregates.sparkSession).select(
            F.lit(["neutral"]), F.explode(F.lit([0.0, 1.0])), F.lit(0.5)
        )
        examples = materialize(
            aggregates.union(dummy_rows).toDF("traits", "label", "weight")
        )
        encoder = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_NUM_HASH_FEATURES
        )
        return cls(Pipeline(stages=[encoder, estimator]).fit(examples), zone)

    @classmethod
    def load(cls, path: str, zone: str = TIMEZONE) -> IntakeModel:
        """Load a saved model. ``zone`` must match the time zone used in training."""
        return cls(PipelineModel.load(path), zone)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def predict(self, tickets: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted value or probability as ``output_col``, without a shuffle."""
        scored = self.pipeline.transform(
            tickets.withColumn("traits", _feature_tokens(self.zone))
        )
        is_classifier = self.pipeline.stages[-1].hasParam("probabilityCol")
        score = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return scored.select(
            *tickets.columns, F.round(score, _DIGITS).alias(output_col)
        )


def fit_resolution_time(tickets: DataFrame, zone: str = TIMEZONE) -> IntakeModel:
    """Fit a regression on ``ln(1 + hours to resolve)`` so that the long tail does not dominate."""
    grouped = usable_resolutions(tickets).groupBy(_feature_tokens(zone))
    estimator = LinearRegression(weightCol="weight", regParam=RIDGE)
    return IntakeModel.fit(
        grouped.agg(F.avg(F.log1p("ttr_hours")), F.count("*")), estimator, zone
    )


def predict_resolution_time(model: IntakeModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, which is never negative."""
    hours = F.expm1(F.greatest("predicted_hours", F.lit(0.0)))
    return model.predict(tickets, "predicted_hours").withColumn(
        "predicted_hours", hours
    )


def with_stayed_open(tickets: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Add ``stayed_open`` (unresolved when the creation day ends), dropping undated tickets."""
    overnight = local_day("resolved", zone) > local_day("created", zone)
    return tickets.filter(all_not_null("created")).withColumn(
        "stayed_open", ~all_not_null("resolved") | overnight
    )


def fit_overnight_risk(tickets: DataFrame, zone: str = TIMEZONE) -> IntakeModel:
    """Fit a classifier for whether a ticket is still open at the end of its creation day."""
    label = F.col("stayed_open").cast("double")
    counts = (
        with_stayed_open(tickets, zone).groupBy(_feature_tokens(zone), label).count()
    )
    return IntakeModel.fit(
        counts, LogisticRegression(weightCol="weight", regParam=RIDGE), zone
    )


def predict_overnight_risk(model: IntakeModel, tickets: DataFrame) -> DataFrame:
    """Add ``risk``, the probability (0 to 1) that the ticket stays open overnight."""
    return model.predict(tickets, "risk")
