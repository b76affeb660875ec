"""Forecasting and prediction models trained and scored with Spark."""
