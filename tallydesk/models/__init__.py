"""Forecasting and prediction models, all fitted on aggregates rather than individual rows."""
