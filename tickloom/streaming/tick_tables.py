"""Tables maintained incrementally from a stream of ticks.

Each job maps a tick to a table row and defines how rows with the same key are merged. The merges
are order-independent, so there is no lateness cutoff: a late tick updates the row for its key.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import times
from tickloom.functions.times import AVERAGE_WINDOW, MINUTE, SECOND
from tickloom.functions.values import finite_or_null, is_finite, is_non_empty
from tickloom.operators import averages, ticks
from tickloom.sources.keyed_table import REVISION, KeyedTable, merge_by_aggregation
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings


class TickTableJob(BatchJob):
    """Base job that upserts the output of :meth:`rows` for each batch into the table at ``path``."""

    schema: str
    keys: tuple[str, ...]
    time_column: str
    aggregates: dict

    def __init__(
        self, spark: SparkSession, source: Topic, path: str, settings: JobSettings
    ):
        super().__init__(spark, settings)
        self.source = source
        self.table = KeyedTable(
            spark,
            path,
            self.schema,
            merge_by_aggregation(self.keys, **self.aggregates),
            self.time_column,
        )

    @abstractmethod
    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Map each valid tick to a row of the table."""

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(self.rows(batch_df), label)

    def read(self) -> DataFrame:
        return self.table.read().drop(REVISION)


class TradeTimeAverageJob(TickTableJob):
    """Computes per-symbol averages over 5-second tumbling windows of trade time.

    A tick that arrives ``grace`` or more after its window ends is counted as late and written to a
    side output. Lateness depends only on the tick's own timestamps, so a single future-dated tick
    cannot make all others late, as it would with a watermark.
    """

    schema = "symbol string, window_start timestamp, n bigint, price_sum double, n_late bigint"
    keys = ("symbol", "window_start")
    time_column = "window_start"
    aggregates = {"n": F.sum, "price_sum": F.sum, "n_late": F.sum}
    grace = 10 * SECOND

    def rows(self, batch_df: DataFrame) -> DataFrame:
        is_late = F.col("is_late")
        return self._judge(batch_df).select(
            "symbol",
            times.window_start("trade_time", AVERAGE_WINDOW).alias("window_start"),
            (~is_late).cast("int").alias("n"),
            F.when(~is_late, F.col("price")).alias("price_sum"),
            is_late.cast("int").alias("n_late"),
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.side_output("late").write_once(
            label, self._judge(batch_df).where("is_late").drop("is_late")
        )
        super().process(batch_df, label)

    def read(self) -> DataFrame:
        return super().read().select(*self.keys, "n", averages.mean(), "n_late")

    def late_ticks(self) -> DataFrame:
        return self.side_output("late").read(schemas.TICK_SCHEMA)

    def _judge(self, batch_df: DataFrame) -> DataFrame:
        lateness_micros = times.micros_between(
            times.window_end("trade_time", AVERAGE_WINDOW), "arrival_ts"
        )
        valid_df = batch_df.where(is_finite("price") & F.col("trade_time").isNotNull())
        return valid_df.withColumn("is_late", lateness_micros >= self.grace)


class MinuteBarJob(TickTableJob):
    """Maintains one-minute open, high, low and close (OHLC) bars by trade time."""

    _TRADE = "struct<trade_time:timestamp,arrival_ts:timestamp,source_partition:bigint,seq:bigint,price:double>"
    schema = (
        "symbol string, minute_start timestamp, "
        f"open {_TRADE}, high_price double, low_price double, close {_TRADE}, n bigint"
    )
    keys = ("symbol", "minute_start")
    time_column = "minute_start"
    aggregates = {
        "open": F.min,
        "high_price": F.max,
        "low_price": F.min,
        "close": F.max,
        "n": F.sum,
    }

    def rows(self, batch_df: DataFrame) -> DataFrame:
        trade = F.struct(*ticks.TRADE_ORDER, "price")
        price = F.col("price")
        return (
            ticks.filter_priced_ticks(batch_df)
            .where(F.col("trade_time").isNotNull())
            .withColumn("minute_start", times.window_start("trade_time", MINUTE))
            .withColumns(
                {
                    "open": trade,
                    "high_price": price,
                    "low_price": price,
                    "close": trade,
                    "n": F.lit(1),
                }
            )
        )

    def read(self) -> DataFrame:
        open_price = F.col("open.price").alias("open_price")
        close_price = F.col("close.price").alias("close_price")
        return (
            super()
            .read()
            .select(*self.keys, open_price, "high_price", "low_price", close_price, "n")
        )


class DistinctTradeJob(TickTableJob):
    """Deduplicates trades within each arrival date, dropping unchanged quotes and redeliveries."""

    schema = "symbol string, trade_time timestamp, price double, arrival_date date, first_arrival timestamp"
    keys = ("symbol", "trade_time", "price", "arrival_date")
    time_column = "first_arrival"
    aggregates = {"first_arrival": F.min}

    def rows(self, batch_df: DataFrame) -> DataFrame:
        trades_df = ticks.filter_valid_trades(batch_df).withColumn(
            "arrival_date", times.utc_date("arrival_ts")
        )
        return trades_df.withColumnRenamed("arrival_ts", "first_arrival")


class FeedSessionJob(TickTableJob):
    """Sessionizes each symbol's feed, starting a new session after a gap longer than ``longest_silence``.

    Ticks within one period of that length always share a session, so the table stores one aggregate row
    per symbol and period. If a late tick bridges two sessions, they are merged at read time.
    """

    schema = (
        "symbol string, period timestamp, first_arrival timestamp, last_arrival timestamp, "
        "n bigint, n_priced bigint, price_sum double"
    )
    keys = ("symbol", "period")
    time_column = "period"
    aggregates = {
        "first_arrival": F.min,
        "last_arrival": F.max,
        "n": F.sum,
        "n_priced": F.sum,
        "price_sum": F.sum,
    }
    longest_silence = 30 * SECOND

    def rows(self, batch_df: DataFrame) -> DataFrame:
        price = finite_or_null("price")
        return batch_df.where(is_non_empty("symbol")).select(
            "symbol",
            times.window_start("arrival_ts", self.longest_silence).alias("period"),
            F.col("arrival_ts").alias("first_arrival"),
            F.col("arrival_ts").alias("last_arrival"),
            F.lit(1).alias("n"),
            price.isNotNull().cast("int").alias("n_priced"),
            price.alias("price_sum"),
        )

    def read(self) -> DataFrame:
        return ticks.sessionize(super().read(), self.longest_silence)
