"""Batch queries on intraday prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import averages, quotes, ticks
from tickloom.sources.dataset import load, load_for_decoding


def symbol_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-second averages per symbol from stored quotes, to backfill or validate the stream."""
    quote_ticks = quotes.to_ticks(load_for_decoding(spark, data_dir, "quote_messages"))
    return averages.totals(quote_ticks).withColumn("average", averages.mean())


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-second averages across all symbols from stored quotes."""
    quote_ticks = quotes.to_ticks(load_for_decoding(spark, data_dir, "quote_messages"))
    return averages.totals(quote_ticks, by=()).withColumn("average", averages.mean())


def average_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and averages at four time grains, per symbol and for the whole market."""
    return averages.rollup_averages(load(spark, data_dir, "ticks"))


def gap_filled_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-second averages per symbol, forward-filling gaps of up to a minute."""
    return averages.fill_gaps(load(spark, data_dir, "ticks"))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and minute."""
    return averages.time_weighted(load(spark, data_dir, "ticks"))


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility from its one-minute closes."""
    return ticks.realised_volatility(load(spark, data_dir, "ticks"))
