"""Streaming job that maintains a chart series for every watched symbol."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import SECOND
from tickloom.operators import charts, watchlist
from tickloom.operators.relational import lookup_join, union_all
from tickloom.sources.channels import TopicChannelAdapter
from tickloom.sources.keyed_table import KeyedTable, merge_keep_latest
from tickloom.sources.scratch import materialize
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings

PointOrder = Literal["receipt", "window", "topic"]

# Below this row count, merging on write is not worth the shuffles. The rows are merged during compaction instead.
REDUCE_FROM = 100_000

_POINTS_SCHEMA = "symbol string, at timestamp, x double, y double"
_RECEIPT_ORDER_SCHEMA = f"{_POINTS_SCHEMA}, place bigint"
_TIME_ORDER_SCHEMA = f"{_POINTS_SCHEMA}, place double, arrival_ts timestamp, source_partition bigint, seq bigint"
_SERIES_SCHEMA = f"symbol string, watched_since timestamp, points {schemas.POINTS_TYPE}"


class DashboardJob(BatchJob):
    """Maintains the latest ``size`` points for each symbol since it was last added to the watchlist.

    With ``order="receipt"``, points use the channel's delivery time and order. Otherwise they are
    ordered and deduplicated by event time, keeping the last to arrive. With ``"window"`` a point is
    shown if its event time is at or after the time its symbol was added; with ``"topic"`` its arrival
    time is compared instead.

    Commands may arrive before or after the points they affect. The job therefore retains, per symbol,
    the few points and commands that can still affect the result, and rebuilds the series of the symbols
    in each batch. Both are reduced map-side, so a hot symbol's rows never all end up in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: Topic,
        commands: Topic,
        channel: str,
        path: str,
        settings: JobSettings,
        *,
        order: PointOrder = "receipt",
        size: int = charts.CHART_POINTS,
    ):
        super().__init__(spark, settings)
        self.messages = messages
        self.command_source = commands
        self.channel = channel
        self.order = order
        self.size = size
        self.points = self.state_table(
            "points",
            _RECEIPT_ORDER_SCHEMA if order == "receipt" else _TIME_ORDER_SCHEMA,
            self._keep_candidates,
        )
        self.commands = self.state_table(
            "commands", schemas.COMMAND_SCHEMA, watchlist.since_last_remove
        )
        self.series = KeyedTable(
            spark, path, _SERIES_SCHEMA, merge_keep_latest(["symbol"])
        )

    def stream(self) -> DataFrame:
        points = charts.to_points(
            charts.filter_by_channel(self.messages.stream(self.spark), self.channel)
        )
        if "source_partition" not in points.columns:
            points = points.withColumn("source_partition", F.lit(0).cast("bigint"))
        valid_points = points.withColumns(self._placement()).where(
            F.col("symbol").isNotNull() & F.col("at").isNotNull()
        )
        return union_all(
            valid_points,
            watchlist.valid_commands(self.command_source.stream(self.spark)),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        batch = batch.persist()
        is_command = F.col("op").isNotNull()
        try:
            n_commands, n_points = batch.agg(
                F.count_if(is_command), F.count_if(~is_command)
            ).first()
            if n_points:
                self.points.upsert(
                    batch.where(~is_command), label, merged=n_points < REDUCE_FROM
                )
            if n_commands:
                self.commands.upsert(
                    batch.where(is_command), label, merged=n_commands < REDUCE_FROM
                )
            if n_points or n_commands:
                self.series.upsert(
                    self._redrawn(batch.select("symbol").distinct()), label, merged=True
                )
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """Return the series of the symbols currently on the watchlist."""
        watched_series = self.series.read().where(F.col("watched_since").isNotNull())
        return watched_series.select(
            "symbol", "watched_since", F.size("points").alias("n_points"), "points"
        )

    def _placement(self) -> dict[str, Column]:
        """Return a point's sort key (``place``) and the timestamp (``at``) compared with ``watched_since``."""
        event_time = F.timestamp_micros(F.round(F.col("x") * SECOND).try_cast("bigint"))
        return {
            "place": F.col("seq" if self.order == "receipt" else "x"),
            "at": event_time if self.order == "window" else F.col("arrival_ts"),
        }

    def _redrawn(self, affected_symbols: DataFrame) -> DataFrame:
        """Rebuild the given symbols' series. A removed symbol gets a tombstone row with a null ``watched_since``."""
        commands, points = (
            table.read_unmerged(table.parts()) for table in (self.commands, self.points)
        )
        symbols = watchlist.watched_since(watchlist.since_last_remove(commands))
        # Materialize because the symbols are used twice: to filter the points, and to include symbols with no points.
        symbols = materialize(
            lookup_join(symbols, affected_symbols, ["symbol"], "left_semi")
        )
        return charts.build_watched_series(points, symbols, self.size, self._standing)

    def _standing(self, points: DataFrame) -> DataFrame:
        return (
            points
            if self.order == "receipt"
            else merge_keep_latest(["symbol", "place"], schemas.ARRIVAL_ORDER)(points)
        )

    def _keep_candidates(self, points: DataFrame) -> DataFrame:
        return self._standing(
            charts.filter_chart_candidates(
                points, self.size, one_per_place=self.order != "receipt"
            )
        )


class TopicDashboardJob(DashboardJob):
    """A dashboard that reads averages directly from a broker topic, without a relay.

    A topic has multiple partitions, no global ordering and at-least-once delivery. Points are therefore
    ordered by event time, and a redelivered or corrected average replaces the existing point regardless
    of its partition or when it is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        averages: Topic,
        commands: Topic,
        path: str,
        settings: JobSettings,
        *,
        size: int = charts.CHART_POINTS,
    ):
        adapter = TopicChannelAdapter(averages, charts.AVERAGE_CHANNEL)
        super().__init__(
            spark,
            adapter,
            commands,
            adapter.channel,
            path,
            settings,
            order="topic",
            size=size,
        )
