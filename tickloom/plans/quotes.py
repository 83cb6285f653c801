"""Queries that decode, validate, encode and generate the quote topic's payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import drift, quotes
from tickloom.plans.workspace import Workspace
from tickloom.schemas import OFFSET_COLUMNS
from tickloom.sources import quote_loads
from tickloom.sources.dataset import load, load_for_decoding

TEST_FEED_START = datetime(2024, 4, 1, tzinfo=UTC)
TEST_FEED_SEED = 42


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all eight quote fields of every message as strings."""
    messages = load_for_decoding(spark, data_dir, "quote_messages")
    return quotes.decode(messages).select(
        *OFFSET_COLUMNS, "envelope_ok", *quotes.QUOTE_FIELDS
    )


def typed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quotes with a valid price into a typed tick log, and read it back."""
    workspace = Workspace(spark)
    messages = load(spark, data_dir, "quote_messages")
    return quote_loads.load_tick_log(
        messages, workspace.path("ticks"), workspace.path("quarantine"), "all"
    )


def quote_rejects(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine the messages that cannot be stored, and flag those that also cannot be averaged."""
    messages = load(spark, data_dir, "quote_messages")
    rejects = quote_loads.quarantine_unstorable(
        messages, Workspace(spark).path("quarantine"), "all", strict=strict
    )
    blocks_average = (
        F.col("reason").isin(*quotes.UNPRICED_REASONS).alias("blocks_average")
    )
    return rejects.select(
        *OFFSET_COLUMNS, "arrival_ts", "reason", blocks_average, "payload"
    )


def repaired_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ticks from quotes whose price contains commas or a currency sign."""
    return quotes.repair_prices(load_for_decoding(spark, data_dir, "quote_messages"))


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages per symbol, with rejection reasons."""
    return quotes.quality_report(load_for_decoding(spark, data_dir, "quote_messages"))


def quote_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in quotes each hour, and flag the new ones."""
    field_drift = drift.detect_field_drift(
        load_for_decoding(spark, data_dir, "quote_messages")
    )
    return field_drift.withColumnRenamed("period_start", "hour_start")


def encode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ticks as quote messages, then read them back from the topic and decode them."""
    topic = Workspace(spark).topic("quotes")
    topic.publish(quotes.encode(load(spark, data_dir, "ticks")), "ticks")
    return quotes.decode_trade(topic.read(spark)).select(
        *OFFSET_COLUMNS, "payload", "symbol", "price", "time_text"
    )


def generate_test_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a load-test feed with the tick table's row count and symbols, then read it back and decode it."""
    history = load(spark, data_dir, "tick_history")
    symbols = history.select(F.col("stock_symbol").alias("symbol"))
    topic = Workspace(spark).topic("quotes")
    topic.publish(
        quotes.generate_test_feed(
            symbols, history.count(), TEST_FEED_SEED, TEST_FEED_START
        ),
        "load_test",
    )
    price = F.col("price").cast("int").alias("price")
    return quotes.decode_trade(topic.read(spark)).select(
        "seq", "symbol", "arrival_ts", "time_text", price, "payload"
    )
