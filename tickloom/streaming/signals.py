"""Jobs that publish signals from a stream of ticks: moving averages and price-jump alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import AVERAGE_WINDOW, MINUTE
from tickloom.functions.values import is_finite
from tickloom.operators import averages, ticks
from tickloom.operators.relational import lookup_join, union_all
from tickloom.schemas import ARRIVAL_ORDER, OFFSET_COLUMNS
from tickloom.sources.keyed_table import (
    REVISION,
    KeyedTable,
    MergeFunction,
    merge_by_aggregation,
    keep_all,
    merge_keep_latest,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings
from tickloom.streaming.outbox import (
    Outbox,
    OutboxPosition,
    OutboxMixin,
    PublishStep,
    build_timestamped_payload,
    make_message_builder,
)

_WINDOW_KEY = ("symbol", "window_end")
_PANE_SCHEMA = "symbol string, window_end timestamp, n bigint, price_sum double, low_price double, high_price double"
_MOVING_AVERAGE_SCHEMA = "symbol string, window_end timestamp, n bigint, average double, low_price double, high_price double"

_TICK_SCHEMA = "source_partition bigint, seq bigint, symbol string, arrival_ts timestamp, price double"
_ALERT_SCHEMA = (
    f"{_TICK_SCHEMA}, previous_price double, price_ratio double, withdrawn boolean"
)
# Successive search radii, in days, for finding a symbol's adjacent tick. The first covers a long weekend.
_SEARCH_DAYS = (4, 32, 256, date.max.toordinal())


class SlidingAverageJob(OutboxMixin, BatchJob):
    """Publishes each symbol's mean, low and high over a sliding window of ``length``, every 5 seconds.

    State is stored as 5-second panes, which are aggregated into a window when it is due for publishing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        target: Topic,
        settings: JobSettings,
        length: int = MINUTE,
    ):
        super().__init__(spark, settings)
        self.source = source
        self.length = length
        merge_panes = merge_by_aggregation(
            _WINDOW_KEY, n=F.sum, price_sum=F.sum, low_price=F.min, high_price=F.max
        )
        self.panes = self.state_table("panes", _PANE_SCHEMA, merge_panes, "window_end")
        self.sent = self.state_table(
            "sent", _MOVING_AVERAGE_SCHEMA, merge_keep_latest(_WINDOW_KEY), "window_end"
        )
        self.outbox = Outbox(
            job=self,
            state=self.panes,
            sent=self.sent,
            topic=target,
            results=self._due_windows,
            messages=make_message_builder(
                build_timestamped_payload(
                    "window_end", "symbol", "average", "low_price", "high_price"
                )
            ),
            window=AVERAGE_WINDOW,
            reach=length - AVERAGE_WINDOW,
        )

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark).where(is_finite("price"))

    def process(self, batch_df: DataFrame, label: str) -> None:
        panes_df = batch_df.select(
            "symbol",
            times.window_end("arrival_ts", AVERAGE_WINDOW).alias("window_end"),
            F.lit(1).alias("n"),
            *(
                F.col("price").alias(name)
                for name in ("price_sum", "low_price", "high_price")
            ),
        )
        self.panes.upsert(panes_df, label)
        self.outbox.after_batch()

    def published(self) -> DataFrame:
        """Return the latest values for every published window."""
        return self.sent.read().drop(REVISION)

    def _due_windows(self, step: PublishStep) -> DataFrame:
        panes_df = averages.expand_to_sliding_windows(
            step.read(self.panes, look_back=self.outbox.reach), self.length
        )
        return (
            self.panes.merge(panes_df)
            .where(step.is_due("window_end"))
            .withColumn("average", averages.mean())
        )


class PriceJumpJob(OutboxMixin, BatchJob):
    """Publishes an alert for every tick whose price differs by 5% or more from the symbol's previous tick.

    Ticks are evaluated once the watermark has passed them, against each symbol's last evaluated tick. A
    late tick triggers reprocessing of that symbol's day and the first tick after that day: changed alerts
    are republished, and alerts that no longer apply are retracted with ``withdrawn`` set. Each symbol's
    first and last tick per day are stored separately, so no other day partition of the log is read, and
    that boundary table is scanned only as far as needed to find the symbol's adjacent ticks.
    """

    def __init__(
        self, spark: SparkSession, source: Topic, target: Topic, settings: JobSettings
    ):
        super().__init__(spark, settings)
        self.source = source
        self.log = self.state_table("ticks", _TICK_SCHEMA, keep_all, "arrival_ts")
        self.ends = self.state_table("ends", _TICK_SCHEMA, _make_first_last_merge())
        self.day_edges = self.state_table(
            "edges",
            _TICK_SCHEMA,
            _make_first_last_merge(times.utc_date("arrival_ts")),
            "arrival_ts",
        )
        self.sent = self.state_table(
            "sent", _ALERT_SCHEMA, merge_keep_latest(OFFSET_COLUMNS), "arrival_ts"
        )
        payload = build_timestamped_payload(
            "arrival_ts",
            *OFFSET_COLUMNS,
            "symbol",
            "price",
            "previous_price",
            "price_ratio",
            "withdrawn",
        )
        self.outbox = Outbox(
            self,
            self.log,
            self.sent,
            target,
            self._due_alerts,
            make_message_builder(payload),
        )

    def stream(self) -> DataFrame:
        return ticks.filter_priced_ticks(self.source.stream(self.spark))

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.log.upsert(batch_df, label)
        self.outbox.after_batch()

    def published(self) -> DataFrame:
        """Return the published alerts that have not been retracted."""
        return self.sent.read().where(~F.col("withdrawn")).drop("withdrawn", REVISION)

    def _due_alerts(self, step: PublishStep) -> DataFrame:
        for table in (self.ends, self.day_edges):
            if (table_position := OutboxPosition.of(table)) != step.start:
                table.upsert(
                    self._ticks_between(table_position, step.start), step.start.label
                )
        new_ticks_df = self._ticks_between(step.start, step.end)
        last_evaluated_df = merge_keep_latest(["symbol"], ARRIVAL_ORDER)(
            self.ends.read_unmerged(self.ends.parts())
        )
        if step.earliest > step.start.closed:
            return ticks.find_price_jumps(
                union_all(new_ticks_df, last_evaluated_df)
            ).withColumn("withdrawn", F.lit(False))

        day = times.utc_date("arrival_ts").alias("day")
        late_ticks_df = new_ticks_df.where(
            F.col("arrival_ts") <= times.timestamp_literal(step.start.closed)
        )
        affected_days_df = materialize(late_ticks_df.select("symbol", day).distinct())
        history_df = lookup_join(
            _read_day_partitions(self.log, affected_days_df).select("*", day),
            affected_days_df,
            ["symbol", "day"],
            "left_semi",
        )
        history_df = history_df.where(step.start.covers("arrival_ts")).drop("day")
        adjacent_dfs = self._neighbours(affected_days_df)
        affected_offsets_df = union_all(
            new_ticks_df, history_df, *(df.where("is_later") for df in adjacent_dfs)
        ).select(*OFFSET_COLUMNS, day)
        affected_offsets_df = materialize(affected_offsets_df.distinct())

        context_df = materialize(
            union_all(new_ticks_df, last_evaluated_df, history_df, *adjacent_dfs)
        )
        alerts_df = ticks.find_price_jumps(context_df).join(
            affected_offsets_df, list(OFFSET_COLUMNS), "left_semi"
        )
        active_alerts_df = _read_day_partitions(self.sent, affected_offsets_df).where(
            ~F.col("withdrawn")
        )
        active_alerts_df = active_alerts_df.join(
            affected_offsets_df, list(OFFSET_COLUMNS), "left_semi"
        ).select(alerts_df.columns)
        return union_all(
            alerts_df.subtract(active_alerts_df).withColumn("withdrawn", F.lit(False)),
            active_alerts_df.join(
                alerts_df, list(OFFSET_COLUMNS), "left_anti"
            ).withColumn("withdrawn", F.lit(True)),
        )

    def _neighbours(self, affected_days_df: DataFrame) -> list[DataFrame]:
        """Return each symbol's last evaluated tick before the affected ``day`` and its first after it (``is_later``).

        The symbol's overall first and last ticks show whether these exist, so the search widens only for those that do.
        """
        key_columns = ["symbol", "day", "is_later"]
        tick = F.struct(*ARRIVAL_ORDER, "price")
        day_offset = F.datediff(times.utc_date("arrival_ts"), "day")
        distance = F.when(F.col("is_later"), day_offset).otherwise(-day_offset)
        nearest_tick = (
            F.when(F.col("is_later"), F.min(tick)).otherwise(F.max(tick)).alias("tick")
        )

        first_last_df = (
            self.ends.read(keys=affected_days_df.select("symbol"))
            .join(affected_days_df, "symbol")
            .where(day_offset != 0)
        )
        unmatched_df = materialize(
            first_last_df.withColumn("is_later", day_offset > 0)
            .select(key_columns)
            .distinct()
        )
        matched_dfs = []
        for radius_days in _SEARCH_DAYS:
            if not (days := _collect_distinct_days(unmatched_df)):
                break
            nearby_parts = [
                part
                for part in self.day_edges.parts()
                if any(abs(part.day - day).days <= radius_days for day in days)
            ]
            candidates_df = self.day_edges.read(
                nearby_parts, keys=unmatched_df.select("symbol")
            ).join(unmatched_df, "symbol")
            matched_dfs.append(
                materialize(
                    candidates_df.where(distance.between(1, radius_days))
                    .groupBy(key_columns)
                    .agg(nearest_tick)
                )
            )
            unmatched_df = unmatched_df.join(matched_dfs[-1], key_columns, "left_anti")
        return [df.select("symbol", "is_later", "tick.*") for df in matched_dfs]

    def _ticks_between(self, start: OutboxPosition, end: OutboxPosition) -> DataFrame:
        candidates_df = self.log.read(start.parts_beyond(self.log))
        return candidates_df.where(
            end.covers("arrival_ts") & ~start.covers("arrival_ts")
        )


def _make_first_last_merge(*group_columns: Column) -> MergeFunction:
    """Return a merge function that keeps the first and last tick per symbol and optional ``group_columns``."""

    def merge(df: DataFrame) -> DataFrame:
        tick = F.struct(*ARRIVAL_ORDER, "price", REVISION)
        first_last_df = df.groupBy("symbol", *group_columns).agg(
            F.array(F.min(tick), F.max(tick)).alias("edges")
        )
        return first_last_df.select("symbol", F.inline(F.array_distinct("edges")))

    return merge


def _collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct ``day`` values to the driver, which is safe because dates have low cardinality."""
    return {row.day for row in df.select("day").distinct().collect()}


def _read_day_partitions(table: KeyedTable, days_df: DataFrame) -> DataFrame:
    days = _collect_distinct_days(days_df)
    return table.read([part for part in table.parts() if part.day in days])
