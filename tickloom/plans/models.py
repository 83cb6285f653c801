"""Queries that fit a model and apply it."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import models
from tickloom.sources.dataset import load

log = logging.getLogger(__name__)

# Train/test split: models are trained on data before these cutoffs and evaluated on the rest.
INTRADAY_SPLIT = datetime(2024, 3, 28, tzinfo=UTC)
DAILY_SPLIT = date(2024, 3, 11)


def next_average_forecast(
    spark: SparkSession, data_dir: str, split: datetime = INTRADAY_SPLIT
) -> DataFrame:
    """Forecast each 5-second average from ``split`` onward and log the forecast error."""
    forecast = models.forecast_next_average(load(spark, data_dir, "ticks"), split)
    log.info(
        "mean capped error %s, against %s for no change",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast.rows


def volatility_forecast(
    spark: SparkSession, data_dir: str, split: date = DAILY_SPLIT
) -> DataFrame:
    """Forecast the magnitude of each daily return from ``split`` onward and log the forecast error."""
    forecast = models.forecast_move_size(load(spark, data_dir, "tick_history"), split)
    log.info(
        "mean squared error %s, against %s for a constant",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast.rows


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into eight clusters by typical return magnitude, drift and activity."""
    return models.cluster_symbols(load(spark, data_dir, "tick_history"))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tick with anomaly scores for its price, timing and age."""
    return models.score_anomalies(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "tick_history")
    )
