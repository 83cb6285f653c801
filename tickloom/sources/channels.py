"""Publish/subscribe channels that dashboards subscribe to."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.schemas import OFFSET_COLUMNS
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import materialize
from tickloom.sources.topics import FolderTopic, KafkaTopic, Producer, Topic, open_topic

# Maximum number of messages sent to the server in one round trip.
PIPELINE_BATCH_SIZE = 1000

# The last offset an attempt delivered for each source partition, and the error that stopped it, if any.
_DELIVERY_PROGRESS_SCHEMA = (
    "source_partition bigint, delivered_seq bigint, error string"
)


class DeliveryError(ConnectionError):
    """Raised when a batch is still not fully delivered after all attempts."""


@dataclass(frozen=True)
class FolderChannels:
    """A Parquet-backed substitute for a publish/subscribe server. Delivery is exactly-once."""

    path: str

    def deliver(self, messages: DataFrame, label: str, progress_dir: Folder) -> None:
        """Write a batch atomically, so ``progress_dir`` is unused. Its files, sorted by name, are in offset order."""
        Folder(messages.sparkSession, self.path).write_once(
            label, messages.orderBy(*OFFSET_COLUMNS)
        )

    def subscription(self) -> FolderTopic:
        """Return the messages from all channels as a source topic for other jobs."""
        return FolderTopic(self.path, schemas.RELAYED_SCHEMA)


@dataclass(frozen=True)
class TopicChannelAdapter:
    """Exposes a topic, such as the averages topic on a broker, as if it were relayed to ``channel``."""

    topic: Topic
    channel: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self.topic.read(spark).withColumn("channel", F.lit(self.channel))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.topic.stream(spark).withColumn("channel", F.lit(self.channel))

    def publish(self, messages: DataFrame, label: str) -> None:
        self.topic.publish(messages, label)

    def sole_producer(self) -> Producer:
        return self.topic.sole_producer()


@dataclass(frozen=True)
class ClientChannels:
    """Publishes to a server through a redis-py-style client with ``pipeline()`` and ``close()``.

    Each source partition is sent by one task, in offset order, through a client that the task opens with
    ``connect``. Ordered delivery is sequential, so the topic's partition count limits the relay's parallelism.
    A task can spill its sort to disk and buffers one pipeline batch at a time. Null payloads cannot be
    published and are sent as empty bytes.

    A failed partition does not block the others. Each partition's last delivered offset is saved as its
    high-water mark, and the next attempt or run resumes after it. Delivery is still at-least-once: a failed
    pipeline batch is resent in full, as are the messages handled by a lost executor.
    """

    connect: Callable[[], Any]
    attempts: int = 3
    # Initial retry backoff, doubled after each attempt.
    pause_seconds: float = 0.5
    messages_per_trip: int = PIPELINE_BATCH_SIZE

    def deliver(self, messages: DataFrame, label: str, progress_dir: Folder) -> None:
        """Send a batch with retries. Progress is tracked per batch, so lower offsets in later batches are not lost."""
        progress_dir = progress_dir / label
        for attempt in range(self.attempts):
            time.sleep(attempt and self.pause_seconds * 2 ** (attempt - 1))
            progress = materialize(
                self._send(_filter_undelivered(messages, progress_dir))
            )
            failure = progress.where(F.col("error").isNotNull()).first()
            if failure or progress_dir.exists():
                progress_dir.write_once(f"attempt_{progress_dir.count()}", progress)
            if not failure:
                return
        raise DeliveryError(
            f"partition {failure.source_partition} failed {self.attempts} times: {failure.error}"
        )

    def _send(self, messages: DataFrame) -> DataFrame:
        """Return delivery progress per source partition. Messages are sent lazily, when the result is evaluated."""
        connect = self.connect
        chunk_size = self.messages_per_trip
        schema = to_arrow_schema(StructType.fromDDL(_DELIVERY_PROGRESS_SCHEMA))

        def send_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for partition, pending_rows in groupby(
                rows, lambda row: row["source_partition"]
            ):
                progress = {"source_partition": partition}
                client = None
                try:
                    client = connect()
                    pipeline = client.pipeline(transaction=False)
                    while chunk := list(islice(pending_rows, chunk_size)):
                        for message in chunk:
                            pipeline.publish(
                                message["channel"], message["payload"] or b""
                            )
                        pipeline.execute()
                        progress["delivered_seq"] = chunk[-1]["seq"]
                except Exception as error:
                    # Raising would make Spark retry the whole task and resend messages that were already delivered.
                    progress["error"] = repr(error)
                if client is not None:
                    with suppress(Exception):
                        client.close()
                yield pa.RecordBatch.from_pylist([progress], schema)

        sorted_messages = messages.repartition("source_partition").sortWithinPartitions(
            *OFFSET_COLUMNS
        )
        return sorted_messages.select(*OFFSET_COLUMNS, "channel", "payload").mapInArrow(
            send_partitions, _DELIVERY_PROGRESS_SCHEMA
        )


def _filter_undelivered(messages: DataFrame, progress_dir: Folder) -> DataFrame:
    """Return the messages that no earlier attempt has delivered."""
    if not progress_dir.exists():
        return messages
    high_water_marks = (
        progress_dir.read(_DELIVERY_PROGRESS_SCHEMA)
        .groupBy("source_partition")
        .agg(F.max("delivered_seq").alias("mark"))
    )
    is_undelivered = F.col("mark").isNull() | (F.col("seq") > F.col("mark"))
    return messages.join(high_water_marks, "source_partition", "left").where(
        is_undelivered
    )


Channels = FolderChannels | ClientChannels


def open_channels(address: str) -> Channels:
    """Return Redis channels for a ``redis://host:port`` address, or folder-backed channels for any other path."""
    if urlsplit(address).scheme in ("redis", "rediss"):
        return ClientChannels(_redis_connector(address))
    return FolderChannels(address)


def open_subscription(address: str, channel: str) -> Topic:
    """Return a dashboard's message source: the topic at ``kafka://brokers/name``, or folder-backed channels."""
    topic = open_topic(address)
    return (
        TopicChannelAdapter(topic, channel)
        if isinstance(topic, KafkaTopic)
        else FolderChannels(address).subscription()
    )


def _redis_connector(address: str) -> Callable[[], Any]:
    """Return a Redis client factory. The closure is pickled by value, so executors do not need tickloom installed."""

    def connect() -> Any:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "publishing to Redis needs the redis package on every executor"
            ) from error
        return redis.Redis.from_url(address)

    return connect
