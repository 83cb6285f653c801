"""Queries on the watchlist and its subscriptions."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import subscriptions, watchlist
from tickloom.sources.dataset import load


def command_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each command and the resulting watchlist size."""
    return watchlist.compute_command_effects(_commands(spark, data_dir))


def active_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols still watched after all commands are applied, with their subscription start times."""
    return watchlist.active(_commands(spark, data_dir))


def subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each symbol was watched."""
    return watchlist.build_subscriptions(_commands(spark, data_dir))


def watchlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist after adding every symbol that has a saved dashboard series."""
    return watchlist.add_symbols(
        watchlist.watched(_commands(spark, data_dir)),
        load(spark, data_dir, "saved_series"),
    )


def watchlist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist after removing every symbol that the provider reported as unknown (HTTP 404)."""
    not_found_replies = load(spark, data_dir, "provider_replies").where(
        F.col("http_status") == HTTPStatus.NOT_FOUND.value
    )
    return watchlist.remove_symbols(
        watchlist.watched(_commands(spark, data_dir)), not_found_replies
    )


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that arrived while their symbol was watched."""
    return subscriptions.filter_within_subscriptions(
        load(spark, data_dir, "ticks"), subscription_intervals(spark, data_dir)
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's feed coverage and its longest gap without a tick."""
    return subscriptions.compute_coverage(
        load(spark, data_dir, "ticks"), subscription_intervals(spark, data_dir)
    )


def subscription_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price as of the start and end of each subscription."""
    return subscriptions.compute_returns(
        load(spark, data_dir, "ticks"), subscription_intervals(spark, data_dir)
    )


def polling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of provider calls the watchlist required in each hour, for sizing the poller."""
    return subscriptions.polling_load(subscription_intervals(spark, data_dir))


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "watch_commands")
