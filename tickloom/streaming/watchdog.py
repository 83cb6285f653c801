"""Liveness monitoring job that publishes a status change when a symbol's feed times out or recovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import AVERAGE_WINDOW
from tickloom.functions.values import is_non_empty
from tickloom.operators import liveness
from tickloom.operators.relational import union_all
from tickloom.sources.keyed_table import merge_by_aggregation, merge_keep_latest
from tickloom.sources.spans import TimeRanges
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings
from tickloom.streaming.outbox import (
    Outbox,
    OutboxMixin,
    PublishStep,
    build_timestamped_payload,
    make_message_builder,
)

_BURST_SCHEMA = "symbol string, window_end timestamp, first_arrival timestamp, last_arrival timestamp"
_STATUS_CHANGE_KEY = ("symbol", "changed_at", "status")
_STATUS_CHANGE_SCHEMA = (
    "symbol string, changed_at timestamp, status string, withdrawn boolean"
)


class WatchdogJob(OutboxMixin, BatchJob):
    """Publishes ``silent`` when a symbol has no tick within the ``patience`` timeout, and ``live`` on its next tick.

    Timeouts are driven by the clock rather than by input, so they fire even if the entire feed is down.
    A job processing a backlog raises no false alerts for ticks it has not read yet. If a late tick shortens
    or fills a gap, messages that no longer apply are retracted with ``withdrawn`` set, and any new ones are
    published as usual. Regardless of the tick's age, only state within about ``patience`` of it is read.

    Every tick with a symbol counts as a heartbeat, regardless of its price. All symbols time out at the
    end of a drain, unless ``hold_open`` is enabled in the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        target: Topic,
        settings: JobSettings,
        patience: int = liveness.LIVENESS_TIMEOUT,
    ):
        if patience < AVERAGE_WINDOW:
            raise ValueError(
                "ticks are summed up in windows of 5 seconds, so the patience cannot be shorter"
            )
        super().__init__(spark, settings)
        self.source = source
        self.patience = patience
        merge_bursts = merge_by_aggregation(
            ["symbol", "window_end"], first_arrival=F.min, last_arrival=F.max
        )
        self.bursts = self.state_table(
            "bursts", _BURST_SCHEMA, merge_bursts, "window_end"
        )
        self.sent = self.state_table(
            "sent",
            _STATUS_CHANGE_SCHEMA,
            merge_keep_latest(_STATUS_CHANGE_KEY),
            "changed_at",
        )
        self.outbox = Outbox(
            job=self,
            state=self.bursts,
            sent=self.sent,
            topic=target,
            results=self._due_changes,
            messages=make_message_builder(
                build_timestamped_payload("changed_at", "symbol", "status", "withdrawn")
            ),
            window=AVERAGE_WINDOW,
            reach=patience + -patience % AVERAGE_WINDOW,
        )

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark).where(is_non_empty("symbol"))

    def process(self, batch_df: DataFrame, label: str) -> None:
        arrival_columns = (
            F.col("arrival_ts").alias(name)
            for name in ("first_arrival", "last_arrival")
        )
        window_end = times.window_end("arrival_ts", AVERAGE_WINDOW).alias("window_end")
        self.bursts.upsert(
            batch_df.select("symbol", window_end, *arrival_columns), label
        )
        self.outbox.after_batch()

    def published(self) -> DataFrame:
        """Return the published status changes that have not been retracted."""
        return _standing(self.sent.read())

    def _due_changes(self, step: PublishStep) -> DataFrame:
        affected_ranges = TimeRanges.of(
            self.outbox.open_rows(step.start), "window_end"
        ).widened(AVERAGE_WINDOW, self.patience)
        bursts_df = affected_ranges.widened(self.patience, AVERAGE_WINDOW).read(
            self.bursts
        )
        is_due = affected_ranges.holds("changed_at") & (
            F.col("changed_at") < times.timestamp_literal(step.end.closed)
        )
        combined_df = union_all(
            liveness.detect_status_changes(bursts_df, self.patience)
            .where(is_due)
            .withColumn("withdrawn", F.lit(False)),
            _standing(affected_ranges.read(self.sent)).withColumn(
                "withdrawn", F.lit(True)
            ),
        )
        # Take the symmetric difference: a change that is still valid and already sent appears twice and needs no message.
        counts_df = combined_df.groupBy(*_STATUS_CHANGE_KEY).agg(
            F.count("*").alias("n"), F.max("withdrawn").alias("withdrawn")
        )
        return counts_df.where(F.col("n") == 1)


def _standing(sent_df: DataFrame) -> DataFrame:
    return sent_df.where(~F.col("withdrawn")).select(*_STATUS_CHANGE_KEY)
