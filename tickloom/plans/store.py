"""Queries that maintain and read stored ticks."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import daily, history, ticks, watchlist
from tickloom.plans.workspace import Workspace
from tickloom.sources.dataset import load
from tickloom.sources.hourly_table import HourlyAverages
from tickloom.sources.quote_loads import merge_quotes

RETENTION_CUTOFF = date(2024, 3, 1)
HISTORY_START = datetime(2024, 3, 11, tzinfo=UTC)
HISTORY_END = datetime(2024, 3, 27, tzinfo=UTC)
VALUATION_TIME = datetime(2024, 3, 15, 17, tzinfo=UTC)


def tick_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the quotes into a copy of the tick table and return the outcome for each key."""
    workspace = Workspace(spark)
    with workspace.tick_table() as table:
        table.load(load(spark, data_dir, "tick_history"))
        return merge_quotes(
            load(spark, data_dir, "quote_messages"), table, workspace.path("quarantine")
        )


def tick_history_retention(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Downsample a copy of the tick table to hourly ticks before ``cutoff`` and return its contents."""
    with Workspace(spark).tick_table() as table:
        table.load(load(spark, data_dir, "tick_history"))
        table.thin_before(cutoff)
        return table.read()


def tick_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the tick table into segments sorted by symbol and trade time, and return their metadata."""
    with Workspace(spark).tick_table() as table:
        table.load(load(spark, data_dir, "tick_history"))
        return table.compact().describe()


def symbol_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Return the watched symbols' stored ticks in [start, end), numbered in trade-time order."""
    symbols = watchlist.watched(load(spark, data_dir, "watch_commands"))
    return history.read_range(
        load(spark, data_dir, "tick_history"), symbols, start, end
    )


def watchlist_prices_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = VALUATION_TIME
) -> DataFrame:
    """Return each watched symbol's latest tick as of ``moment``, using the index of a compacted tick table copy."""
    with Workspace(spark).tick_table() as table:
        table.load(load(spark, data_dir, "tick_history"))
        table.compact()
        return table.read_as_of(
            watchlist.watched(load(spark, data_dir, "watch_commands")), moment
        )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days missing from each symbol's stored history, as date ranges to backfill."""
    return daily.find_missing_days(load(spark, data_dir, "tick_history"))


def latest_tick_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks as the store would, returning the latest per key and the number of writes it superseded."""
    return ticks.latest_per_key(load(spark, data_dir, "ticks"))


def hourly_average_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the ticks, one day at a time, into an hourly averages table and return its contents."""
    table = HourlyAverages(spark, Workspace(spark).path("hourly"))
    table.load_all(load(spark, data_dir, "ticks"))
    return table.read()
