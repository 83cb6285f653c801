"""Streaming jobs that maintain tables with one current row per symbol.

Their state grows only with the number of symbols, so it is kept in Spark's state store, and each
batch upserts the symbols that changed. The RocksDB provider keeps the state off-heap with bounded
memory per executor, and each batch checkpoints only the changed rows.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators import daily, watchlist
from tickloom.operators.ticks import TRADE_ORDER, filter_priced_ticks
from tickloom.sources.folders import ManagedFolder
from tickloom.sources.keyed_table import REVISION, KeyedTable, merge_keep_latest
from tickloom.sources.scratch import materialize
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}


class _BoardJob(BatchJob):
    output_mode = "update"
    query_settings = ROCKSDB_STATE_CONF
    schema: str

    def __init__(
        self, spark: SparkSession, source: Topic, path: str, settings: JobSettings
    ):
        super().__init__(spark, settings)
        self.source = source
        self.table = KeyedTable(spark, path, self.schema, merge_keep_latest(["symbol"]))

    def process(self, batch: DataFrame, label: str) -> None:
        if self.table.has(label):
            # The state store commits a replayed batch only if all its rows are consumed.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, label, merged=True)

    def read(self) -> DataFrame:
        return self.table.read().drop(REVISION)


class WatchlistJob(_BoardJob):
    """Maintains the status of every symbol in the command stream. Removed symbols are kept as inactive."""

    schema = "symbol string, active boolean, last_seq bigint, last_ts timestamp, n_commands bigint"

    def stream(self) -> DataFrame:
        return watchlist.status(self.source.stream(self.spark))


class QuoteBoardJob(_BoardJob):
    """Maintains each symbol's latest trade and the ratio of its price to the last close before the trade date.

    Trades timestamped after their arrival are ignored. ``history`` is read once, when the job is created.
    """

    schema = "symbol string, trade_time timestamp, price double, previous_close double, price_ratio double"

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        history: DataFrame,
        path: str,
        settings: JobSettings,
    ):
        super().__init__(spark, source, path, settings)
        self.closes = materialize(_get_daily_closes(history))

    def stream(self) -> DataFrame:
        trades = filter_priced_ticks(self.source.stream(self.spark)).where(
            F.col("trade_time") <= F.col("arrival_ts")
        )
        latest_trades = trades.groupBy("symbol").agg(
            F.max(F.struct(*TRADE_ORDER, "price")).alias("trade")
        )
        return latest_trades.select("symbol", "trade.trade_time", "trade.price")

    def process(self, batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        trade_date = times.utc_date("trade_time")
        candidate_closes = self.closes.where(
            F.col("next_date") >= (batch.agg(F.min(trade_date)).first()[0] or date.max)
        )
        is_previous_close = (F.col("close_date") < trade_date) & (
            trade_date <= F.col("next_date")
        )
        board = batch.join(
            candidate_closes,
            (F.col("symbol") == F.col("close_symbol")) & is_previous_close,
            "left",
        )
        super().process(
            board.withColumn("price_ratio", F.col("price") / F.col("previous_close")),
            label,
        )


class LiveQuoteBoardJob(QuoteBoardJob):
    """A long-running quote board that reloads closing prices from the tick table on each new UTC day."""

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        tick_table: TickTable,
        path: str,
        settings: JobSettings,
    ):
        self._read_on = times.micros_to_date(settings.now())
        super().__init__(spark, source, tick_table.read(), path, settings)
        self.stored = tick_table
        self._reread: ManagedFolder | None = None

    def process(self, batch: DataFrame, label: str) -> None:
        if (today := times.micros_to_date(self.settings.now())) != self._read_on:
            new_snapshot = self.side_output("closes").write_once(
                uuid.uuid4().hex, _get_daily_closes(self.stored.read())
            )
            new_snapshot.remove_at_exit()
            old_snapshot, self._reread = self._reread, new_snapshot
            self.closes, self._read_on = new_snapshot.read(self.closes.schema), today
            if old_snapshot:
                old_snapshot.remove()
        super().process(batch, label)


def _get_daily_closes(history: DataFrame) -> DataFrame:
    closes = daily.close_periods(history).withColumn(
        "next_date", F.coalesce("next_date", F.lit(date.max))
    )
    # Sort so that date filters can skip the files and row groups of superseded closes.
    return closes.orderBy("next_date", "close_symbol")
