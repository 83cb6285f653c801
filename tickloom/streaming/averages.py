"""Streaming jobs that compute average prices from the quote topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import AVERAGE_WINDOW, MINUTE
from tickloom.functions.values import is_non_empty
from tickloom.operators import averages, quotes
from tickloom.sources.keyed_table import (
    REVISION,
    merge_by_aggregation,
    merge_keep_latest,
)
from tickloom.sources.topics import Topic
from tickloom.streaming.job import JobSettings
from tickloom.streaming.outbox import (
    Outbox,
    OutboxMixin,
    PublishStep,
    make_message_builder,
)
from tickloom.streaming.quote_job import QuoteJob


class AverageJob(OutboxMixin, QuoteJob):
    """Publishes the mean price per 5-second window of arrival time, per symbol or for the whole market.

    Each message is timestamped with its window end. A window is published once, when the feed or the
    clock has advanced past it or a drain finishes, and is republished only if late data changes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        target: Topic,
        settings: JobSettings,
        *,
        by_symbol: bool = True,
        **options,
    ):
        super().__init__(spark, source, settings, **options)
        keys = ["window_end"]
        schema = "window_end timestamp, n bigint, price_sum double"
        if by_symbol:
            keys = ["symbol", *keys]
            schema = f"symbol string, {schema}"
        self.totals = self.state_table(
            "totals",
            schema,
            merge_by_aggregation(keys, n=F.sum, price_sum=F.sum),
            "window_end",
        )
        self.sent = self.state_table(
            "sent", f"{schema}, average double", merge_keep_latest(keys), "window_end"
        )
        self.payload = averages.to_message("window_end", by_symbol=by_symbol)
        build_messages = make_message_builder(self.payload)
        self.outbox = Outbox(
            self,
            self.totals,
            self.sent,
            target,
            self._due_averages,
            build_messages,
            window=AVERAGE_WINDOW,
        )

    def process_checked(self, validated_quotes: DataFrame, label: str) -> None:
        rows = quotes.get_accepted_ticks(validated_quotes).withColumns(
            {
                "window_end": times.window_end("arrival_ts", AVERAGE_WINDOW),
                "n": F.lit(1),
                "price_sum": F.col("price"),
            }
        )
        self.totals.upsert(rows, label)
        # A feed containing only rejected quotes is never idle, but its arrivals must still advance time.
        self.outbox.after_batch(self.last_arrival)

    def published(self) -> DataFrame:
        """Return every published window with its totals and its latest message."""
        return (
            self.sent.read()
            .drop(REVISION)
            .withColumn("message", self.payload.cast("string"))
        )

    def _due_averages(self, step: PublishStep) -> DataFrame:
        return (
            step.read(self.totals)
            .where(step.is_due("window_end"))
            .withColumn("average", averages.mean())
        )


class BatchAverageJob(QuoteJob):
    """Publishes the mean price of each micro-batch, timestamped with the processing time.

    The job is stateless and ignores message timestamps, which suits topics where they are
    unreliable. The trade-off is that its output depends on batch timing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        target: Topic,
        settings: JobSettings,
        *,
        by_symbol: bool = True,
        clock: Callable[[], Column] = F.current_timestamp,
        **options,
    ):
        super().__init__(spark, source, settings, **options)
        self.target = target
        self.by_symbol = by_symbol
        self.clock = clock

    def process_checked(self, validated_quotes: DataFrame, label: str) -> None:
        totals = averages.totals(
            quotes.get_accepted_ticks(validated_quotes),
            by=["symbol"] if self.by_symbol else [],
            every=None,
        )
        payload = averages.to_message(self.clock(), by_symbol=self.by_symbol)
        self.target.publish(
            totals.withColumn("average", averages.mean()).select(
                payload.alias("payload")
            ),
            label,
        )


class MarketComparisonJob(QuoteJob):
    """Maintains each symbol's 5-second average alongside the market average for the same window."""

    def __init__(
        self, spark: SparkSession, source: Topic, settings: JobSettings, **options
    ):
        super().__init__(spark, source, settings, **options)
        self.totals = self.state_table(
            "totals",
            "symbol string, window_start timestamp, n bigint, price_sum double",
            merge_by_aggregation(["symbol", "window_start"], n=F.sum, price_sum=F.sum),
            "window_start",
        )

    def process_checked(self, validated_quotes: DataFrame, label: str) -> None:
        self.totals.upsert(
            averages.totals(quotes.get_accepted_ticks(validated_quotes)),
            label,
            merged=True,
        )

    def read(self) -> DataFrame:
        return averages.join_market_totals(self.totals.read())


class FeedMetricsJob(QuoteJob):
    """Tracks per-minute quote topic metrics: volume, rejected quotes, active symbols and mean price."""

    def __init__(
        self, spark: SparkSession, source: Topic, settings: JobSettings, **options
    ):
        super().__init__(spark, source, settings, **options)
        # Aggregate per symbol so that the distinct symbol count stays exact across batches.
        self.totals = self.state_table(
            "totals",
            "minute_start timestamp, symbol string, messages bigint, payload_bytes bigint, n bigint, price_sum double",
            merge_by_aggregation(
                ["minute_start", "symbol"],
                messages=F.sum,
                payload_bytes=F.sum,
                n=F.sum,
                price_sum=F.sum,
            ),
            "minute_start",
        )

    def columns(self) -> Sequence[Column | str]:
        return [*super().columns(), F.length("payload").alias("payload_bytes")]

    def process_checked(self, validated_quotes: DataFrame, label: str) -> None:
        is_accepted = F.col("reason").isNull()
        rows = validated_quotes.select(
            times.window_start("arrival_ts", MINUTE).alias("minute_start"),
            F.when(is_accepted & is_non_empty("symbol"), F.col("symbol")).alias(
                "symbol"
            ),
            F.lit(1).alias("messages"),
            F.coalesce("payload_bytes", F.lit(0)).alias("payload_bytes"),
            is_accepted.cast("int").alias("n"),
            F.col("price").alias("price_sum"),
        )
        self.totals.upsert(rows, label)

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .groupBy("minute_start")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
                F.sum("n").alias("accepted"),
                F.sum(F.col("messages") - F.col("n")).alias("rejected"),
                F.count("symbol").alias("symbols"),
                F.try_divide(F.sum("price_sum"), F.sum("n")).alias("average"),
            )
        )
