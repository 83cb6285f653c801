"""Entry points that run additional streaming jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import failover
from tickloom.operators.alerts import build_breakout_alerts
from tickloom.plans.workspace import Workspace
from tickloom.sources.dataset import as_topic, load
from tickloom.streaming.alerts import PriceAlertJob
from tickloom.streaming.averages import FeedMetricsJob, MarketComparisonJob
from tickloom.streaming.boards import QuoteBoardJob, WatchlistJob
from tickloom.streaming.failover import FailoverJob
from tickloom.streaming.signals import PriceJumpJob, SlidingAverageJob
from tickloom.streaming.subscribed import SubscribedAverageJob
from tickloom.streaming.tick_tables import (
    DistinctTradeJob,
    FeedSessionJob,
    MinuteBarJob,
    TickTableJob,
    TradeTimeAverageJob,
)
from tickloom.streaming.watchdog import WatchdogJob


def stream_symbol_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 5-second average, the market average, and the symbol's weight in the market average."""
    return (
        MarketComparisonJob(
            spark, as_topic(data_dir, "quote_messages"), Workspace(spark).settings
        )
        .run()
        .read()
    )


def stream_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute metrics for the quote topic: volume, rejects, active symbols and mean price."""
    return (
        FeedMetricsJob(
            spark, as_topic(data_dir, "quote_messages"), Workspace(spark).settings
        )
        .run()
        .read()
    )


def stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of every symbol in the command log after all commands are processed."""
    workspace = Workspace(spark)
    job = WatchlistJob(
        spark,
        as_topic(data_dir, "watch_commands"),
        workspace.path("watchlist"),
        workspace.settings,
    )
    return job.run().read()


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote board, which compares each symbol's latest trade with its previous stored close."""
    workspace = Workspace(spark)
    history = load(spark, data_dir, "tick_history")
    job = QuoteBoardJob(
        spark,
        as_topic(data_dir, "ticks"),
        history,
        workspace.path("board"),
        workspace.settings,
    )
    return job.run().read()


def stream_subscribed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-second averages of the ticks that arrived while their symbol was watched."""
    workspace = Workspace(spark)
    ticks = as_topic(data_dir, "ticks")
    commands = as_topic(data_dir, "watch_commands")
    job = SubscribedAverageJob(
        spark, ticks, commands, workspace.path("averages"), workspace.settings
    )
    return job.run().read()


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's published mean, low and high over a one-minute window sliding every 5 seconds."""
    workspace = Workspace(spark)
    job = SlidingAverageJob(
        spark,
        as_topic(data_dir, "ticks"),
        workspace.topic("averages"),
        workspace.settings,
    )
    return job.run().published()


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for price changes of 5% or more between consecutive ticks."""
    workspace = Workspace(spark)
    job = PriceJumpJob(
        spark,
        as_topic(data_dir, "ticks"),
        workspace.topic("alerts"),
        workspace.settings,
    )
    return job.run().published()


def stream_trade_time_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-second averages by trade time (event time), with the count of late ticks."""
    return _run_tick_table_job(TradeTimeAverageJob, spark, data_dir)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute open, high, low and close (OHLC) bars."""
    return _run_tick_table_job(MinuteBarJob, spark, data_dir)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades, deduplicated within each arrival date."""
    return _run_tick_table_job(DistinctTradeJob, spark, data_dir)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's sessions of continuous feed activity."""
    return _run_tick_table_job(FeedSessionJob, spark, data_dir)


def feed_failover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a merged tick log that fails over to the secondary feed when a symbol has no quote for 5 seconds."""
    workspace = Workspace(spark)
    feeds = as_topic(data_dir, "quote_messages"), as_topic(data_dir, "ticks")
    return (
        FailoverJob(spark, *feeds, workspace.path("log"), workspace.settings)
        .run()
        .read()
    )


def failover_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the merged log used the secondary feed, with the prices at failover and failback."""
    return failover.periods(feed_failover_job(spark, data_dir))


def feed_watchdog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's published status changes: silent after 30 seconds without a tick, live on the next tick."""
    workspace = Workspace(spark)
    return (
        WatchdogJob(
            spark,
            as_topic(data_dir, "ticks"),
            workspace.topic("status"),
            workspace.settings,
        )
        .run()
        .published()
    )


def price_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each saved series, the first tick above its maximum and the first below its minimum."""
    workspace = Workspace(spark)
    alert_rules = build_breakout_alerts(load(spark, data_dir, "saved_series"))
    ticks = as_topic(data_dir, "ticks")
    return (
        PriceAlertJob(
            spark, alert_rules, ticks, workspace.path("alerts"), workspace.settings
        )
        .run()
        .read()
    )


def _run_tick_table_job(
    job: type[TickTableJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    workspace = Workspace(spark)
    return (
        job(
            spark,
            as_topic(data_dir, "ticks"),
            workspace.path("table"),
            workspace.settings,
        )
        .run()
        .read()
    )
