"""Streaming job that averages ticks only for symbols on the watchlist."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import times
from tickloom.functions.times import AVERAGE_WINDOW
from tickloom.functions.values import is_finite, is_non_empty
from tickloom.operators import averages, watchlist
from tickloom.operators.relational import lookup_join, union_all
from tickloom.operators.subscriptions import filter_within_subscriptions
from tickloom.sources.keyed_table import Commit, KeyedTable, keep_all, merge_keep_latest
from tickloom.sources.scratch import materialize
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings

_WINDOW_KEY = ["symbol", "window_start"]
_TICK_COLUMNS = ["symbol", "arrival_ts", "price"]
_TICK_SCHEMA = "symbol string, arrival_ts timestamp, price double"
_PERIOD_KEY = ["symbol", "open_seq"]
_PERIOD_COLUMNS = ["valid_from", "close_seq", "valid_to"]
# A null ``valid_from`` is a tombstone. ``since`` and ``until`` bound the time range affected by a row's last change.
_PERIOD_SCHEMA = (
    "symbol string, open_seq bigint, valid_from timestamp, close_seq bigint, valid_to timestamp, "
    "since timestamp, until timestamp"
)
_TOTALS_SCHEMA = "symbol string, window_start timestamp, n bigint, price_sum double"


class SubscribedAverageJob(BatchJob):
    """Maintains 5-second averages of the ticks that arrive while their symbol is on the watchlist.

    A command can arrive long after the ticks it affects, so both streams are logged and subscriptions
    are stored as state. Each batch recomputes the windows containing its ticks and the time ranges in
    which its commands changed a subscription. Only the affected day partitions are read, and the command
    log is read only if the batch contains commands.
    """

    def __init__(
        self,
        spark: SparkSession,
        ticks: Topic,
        commands: Topic,
        path: str,
        settings: JobSettings,
    ):
        super().__init__(spark, settings)
        self.tick_source = ticks
        self.command_source = commands
        self.ticks = self.state_table("ticks", _TICK_SCHEMA, keep_all, "arrival_ts")
        self.commands = self.state_table("commands", schemas.COMMAND_SCHEMA, keep_all)
        self.periods = self.state_table(
            "periods", _PERIOD_SCHEMA, merge_keep_latest(_PERIOD_KEY)
        )
        self.totals = KeyedTable(
            spark, path, _TOTALS_SCHEMA, merge_keep_latest(_WINDOW_KEY), "window_start"
        )

    def stream(self) -> DataFrame:
        ticks_df = self.tick_source.stream(self.spark).where(
            is_non_empty("symbol") & is_finite("price")
        )
        return union_all(
            ticks_df, watchlist.valid_commands(self.command_source.stream(self.spark))
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        is_command = F.col("op").isNotNull()
        # Cache only the columns the two logs store, which excludes a tick's offset and trade time.
        batch_df = batch_df.select(
            *_TICK_COLUMNS, F.when(is_command, F.col("seq")).alias("seq"), "ts", "op"
        ).persist()
        try:
            ticks_df = batch_df.where(~is_command).select(*_TICK_COLUMNS)
            ticks_commit = self.ticks.upsert(ticks_df, label)
            ticks_by_day = ticks_df.groupBy("symbol", times.utc_date("arrival_ts"))
            changed_range_dfs = [
                ticks_by_day.agg(*_time_range_aggregates("arrival_ts", "arrival_ts"))
            ]
            if not batch_df.where(is_command).isEmpty():
                commands_commit = self.commands.upsert(
                    batch_df.where(is_command), label
                )
                periods_commit = self.periods.upsert(
                    self._changed(commands_commit), label, merged=True
                )
                changed_range_dfs.append(self.periods.rows_of(periods_commit))
            if ticks_commit.first == 1:
                totals_df = averages.totals(
                    filter_within_subscriptions(ticks_df, self._subscriptions())
                )
            else:
                totals_df = self._recompute(
                    union_all(*changed_range_dfs).select("symbol", "since", "until")
                )
            self.totals.upsert(totals_df, label, merged=True)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .where(F.col("n") > 0)
            .select(*_WINDOW_KEY, "n", averages.mean())
        )

    def _subscriptions(self, symbols_df: DataFrame | None = None) -> DataFrame:
        return (
            self.periods.read(keys=symbols_df)
            .where(F.col("valid_from").isNotNull())
            .select(*_PERIOD_KEY, *_PERIOD_COLUMNS)
        )

    def _changed(self, commands_commit: Commit) -> DataFrame:
        """Return the subscriptions that new commands insert, update or delete, each with its affected time range."""
        symbols_df = self.commands.rows_of(commands_commit).select("symbol")
        # Materialize because building subscriptions rescans its input. The first commit is the whole log, so it needs no lookup.
        commands_df = (
            self.commands.read()
            if commands_commit.first == 1
            else materialize(self.commands.read(keys=symbols_df))
        )
        old_df, new_df = (
            periods_df.select(*_PERIOD_KEY, F.struct(*_PERIOD_COLUMNS).alias(name))
            for name, periods_df in [
                ("old", self._subscriptions(symbols_df)),
                ("new", watchlist.build_subscriptions(commands_df)),
            ]
        )
        start_times = [F.col(f"{name}.valid_from") for name in ("old", "new")]
        end_times = [
            F.when(
                F.col(name).isNotNull(),
                F.coalesce(f"{name}.valid_to", _far_future_timestamp()),
            )
            for name in ("old", "new")
        ]
        range_start = F.when(
            start_times[0] == start_times[1], F.least(*end_times)
        ).otherwise(F.least(*start_times))
        changed_df = old_df.join(new_df, _PERIOD_KEY, "full").where(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        return changed_df.select(
            *_PERIOD_KEY,
            "new.*",
            range_start.alias("since"),
            F.greatest(*end_times).alias("until"),
        )

    def _recompute(self, changed_ranges_df: DataFrame) -> DataFrame:
        """Recompute the totals of all windows that overlap the time ranges in ``changed_ranges_df``."""
        partition_days = F.lit(sorted({part.day for part in self.ticks.parts()})).cast(
            "array<date>"
        )
        affected_days = F.filter(
            partition_days,
            lambda day: day.between(times.utc_date("since"), times.utc_date("until")),
        )
        affected_df = (
            changed_ranges_df.withColumn("day", F.explode(affected_days))
            .groupBy("symbol", "day")
            .agg(*_time_range_aggregates("since", "until"))
        )
        affected_df = materialize(affected_df)
        start_micros_by_day = dict(
            affected_df.groupBy("day").agg(F.unix_micros(F.min("since"))).collect()
        )
        min_window_start = (
            min(start_micros_by_day.values(), default=0)
            // AVERAGE_WINDOW
            * AVERAGE_WINDOW
        )
        parts = [part for part in self.ticks.parts() if part.day in start_micros_by_day]
        candidates_df = self.ticks.read(
            parts,
            where=F.col("arrival_ts") >= times.timestamp_literal(min_window_start),
        )
        tick_window, first_window, last_window = (
            times.window_start(name, AVERAGE_WINDOW)
            for name in ("arrival_ts", "since", "until")
        )
        ticks_df = lookup_join(
            candidates_df.withColumn("day", times.utc_date("arrival_ts")),
            affected_df,
            ["symbol", "day"],
        )
        ticks_df = materialize(
            ticks_df.where(tick_window.between(first_window, last_window)).select(
                "symbol", "arrival_ts", "price"
            )
        )
        # A window with no subscribed ticks left gets n = 0, which overwrites its previous totals.
        windows_df = averages.totals(ticks_df).select(*_WINDOW_KEY)
        subscribed_totals_df = averages.totals(
            filter_within_subscriptions(
                ticks_df, self._subscriptions(affected_df.select("symbol"))
            )
        )
        return windows_df.join(subscribed_totals_df, _WINDOW_KEY, "left").fillna(
            {"n": 0}
        )


def _time_range_aggregates(start_column: str, end_column: str) -> list[Column]:
    return [F.min(start_column).alias("since"), F.max(end_column).alias("until")]


def _far_future_timestamp() -> Column:
    return F.lit(datetime(9000, 1, 1, tzinfo=UTC))
