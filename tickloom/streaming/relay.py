"""Relaying a topic to a publish/subscribe channel and backfilling undelivered messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.audits import find_undelivered
from tickloom.operators.charts import filter_by_channel
from tickloom.schemas import OFFSET_COLUMNS, RELAYED_SCHEMA
from tickloom.sources.channels import Channels
from tickloom.sources.folders import Folder
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings


class RelayJob(BatchJob):
    """Publishes every message of a topic to ``channel``, in offset order within each source partition.

    Messages are forwarded as is, without parsing or filtering.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        channel: str,
        target: Channels,
        settings: JobSettings,
    ):
        super().__init__(spark, settings)
        self.source = source
        self.channel = channel
        self.target = target

    def stream(self) -> DataFrame:
        messages = self.source.stream(self.spark).withColumn(
            "channel", F.lit(self.channel)
        )
        return messages.select(*OFFSET_COLUMNS, "arrival_ts", "channel", "payload")

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.target.deliver(batch_df, label, self.side_output("marks"))


def backfill(
    sent_df: DataFrame,
    received_df: DataFrame,
    channel: str,
    target: Channels,
    home: str,
) -> None:
    """Resend, in offset order, the messages on ``channel`` missing from the subscriber log ``received_df``.

    Unlike the topic, a channel does not retain messages for disconnected subscribers. The messages to
    resend are first recorded under ``home/planned``, so a rerun with the same ``home`` completes a failed
    run and never resends a message twice, even if it has not appeared in the subscriber log yet.
    """
    planned, delivered, markers = (
        Folder(sent_df.sparkSession, home) / name
        for name in ("planned", "delivered", "marks")
    )
    undelivered_df = find_undelivered(
        sent_df, filter_by_channel(received_df, channel)
    ).withColumn("channel", F.lit(channel))
    unplanned_df = undelivered_df.join(
        planned.read(RELAYED_SCHEMA), [*OFFSET_COLUMNS, "channel"], "left_anti"
    )
    planned.write_once(
        f"backfill_{len(planned.names()):010d}_{uuid.uuid4().hex}", unplanned_df
    )
    for label in sorted(set(planned.names()) - set(delivered.names())):
        target.deliver((planned / label).read(RELAYED_SCHEMA), label, markers)
        (delivered / label).create()
