"""Audit queries for the feeds, the relay and the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audits, averages, charts, quotes, sketches, ticks
from tickloom.sources.dataset import load, load_for_decoding


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, redeliveries and timestamp regressions in each partition of each feed."""
    feeds = "quote_messages", "ticks", "average_messages"
    return audits.offsets({name: load(spark, data_dir, name) for name in feeds})


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many seconds each block of ten quote messages took to arrive."""
    return audits.ingest_rate(load(spark, data_dir, "quote_messages"))


def relay_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find averages that the channel lost, duplicated or delivered without a matching source message."""
    received = charts.filter_by_channel(
        load(spark, data_dir, "channel_messages"), charts.AVERAGE_CHANNEL
    )
    return audits.find_delivery_mismatches(
        load(spark, data_dir, "average_messages"), received
    )


def relay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly count and latency of averages delivered to the channel."""
    received = charts.filter_by_channel(
        load(spark, data_dir, "channel_messages"), charts.AVERAGE_CHANNEL
    )
    return audits.relay_latency(load(spark, data_dir, "average_messages"), received)


def relay_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that reached the subscriber out of offset order, per partition of the average topic."""
    received = charts.filter_by_channel(
        load(spark, data_dir, "channel_messages"), charts.AVERAGE_CHANNEL
    )
    return audits.check_delivery_order(
        load(spark, data_dir, "average_messages"), received
    )


def provider_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the provider's hourly success rate, with a breakdown of failures by type."""
    return audits.compute_availability(load(spark, data_dir, "provider_replies"))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive fetch failures per symbol, with their recovery times."""
    return audits.find_outages(load(spark, data_dir, "provider_replies"))


def symbol_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each symbol's exchange and provider ID."""
    messages = load_for_decoding(spark, data_dir, "quote_messages")
    return audits.listing_versions(
        quotes.decode(messages, ["symbol", "provider_id", "exchange_name"])
    )


def symbol_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by shared provider IDs, which indicate renames or alternate spellings of a listing."""
    messages = load_for_decoding(spark, data_dir, "quote_messages")
    return audits.alias_groups(quotes.decode(messages, ["symbol", "provider_id"]))


def feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quote topic with the secondary feed, per symbol and minute."""
    quote_ticks = quotes.to_ticks(load_for_decoding(spark, data_dir, "quote_messages"))
    return averages.compare_feeds(quote_ticks, load(spark, data_dir, "ticks"))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive polls that returned the same trade."""
    return ticks.find_stale_runs(load(spark, data_dir, "ticks"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad ticks: prices more than 10% from their symbol's median in that minute."""
    return ticks.find_outliers(load(spark, data_dir, "ticks"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the delay between trade time and arrival time."""
    return sketches.delay_percentiles(load(spark, data_dir, "ticks"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active symbols and tick-table keys per hour, per day and overall."""
    return sketches.distinct_counts(load(spark, data_dir, "ticks"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that account for at least 1% of an hour's ticks."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "ticks"))
